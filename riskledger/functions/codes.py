"""Flags and buckets for the categorical fields of a transfer."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from riskledger.functions.text import decimal_number

# Codes used in the transfer feed.
OWN_BANK_TYPE = "01"
KNOWN_CURRENCIES = ("TWD", "USD")
OTHER_CURRENCY = "OTHER"
UNKNOWN_CHANNEL = "UNK"


def self_transfer_code(marker: Column) -> Column:
    """Return 1 for exactly ``Y``, 0 for exactly ``N`` and -1 for anything else."""
    return when(marker == "Y", 1).when(marker == "N", 0).otherwise(-1)


def own_bank_flag(account_type: Column) -> Column:
    """Return 1 if the account type parses to the number 1, otherwise 0."""
    return when(
        (account_type == OWN_BANK_TYPE) | (decimal_number(account_type) == 1), 1
    ).otherwise(0)


def currency_bucket(currency: Column, kept: Sequence[str] = KNOWN_CURRENCIES) -> Column:
    """Return the matching currency code from ``kept`` (case-insensitive), or ``OTHER``."""
    matches = [when(currency.isin(_case_variants(code)), code) for code in kept]
    return coalesce(*matches, lit(OTHER_CURRENCY))


def channel_or_unknown(channel: Column) -> Column:
    """Return the channel unchanged, or ``UNK`` if it is null or empty."""
    return when(channel != "", channel).otherwise(UNKNOWN_CHANNEL)


def _case_variants(code: str) -> list[str]:
    """Return all case variants of a short code. Matching these is cheaper than case-folding each row."""
    return ["".join(letters) for letters in product(*zip(code.upper(), code.lower()))]
