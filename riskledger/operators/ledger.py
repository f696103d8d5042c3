"""Normalise transfers and explode them into payer and payee rows: the source ledger for all account features."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    struct,
    when,
)

from riskledger.concurrency import run_concurrently
from riskledger.functions import clock, codes
from riskledger.functions.numeric import clip_magnitude, finite
from riskledger.functions.text import clean_id
from riskledger.operators.quantiles import exact_quantiles
from riskledger.operators.skew import KeyedRows, KeyDistribution
from riskledger.settings import AMOUNT_QUANTILE
from riskledger.small_tables import create_small_dataframe
from riskledger.workspace import checkpoint

log = logging.getLogger(__name__)

TIME_FIELDS = ("min_of_day", "min5_bin", "is_night", "is_peak")
# Each channel adds two feature columns. A higher cardinality means the field isn't a channel code.
MAX_CHANNELS = 5_000
# Maps each categorical feature prefix to its source ledger column.
CATEGORY_COLUMNS = {"chan": "channel_type", "ccy": "currency_bucket"}


@dataclass(frozen=True)
class Vocabulary:
    """The channels and currency buckets that get their own feature columns, in ascending order."""

    channels: tuple[str, ...]
    currencies: tuple[str, ...]

    def categories(self) -> list[tuple[str, str, tuple[str, ...]]]:
        """Return (feature prefix, ledger column, values) for each categorical column."""
        return [
            (*prefix_and_column, values)
            for prefix_and_column, values in zip(
                CATEGORY_COLUMNS.items(), (self.channels, self.currencies)
            )
        ]


def payer_and_payee() -> tuple[Column, Column]:
    """Return the cleaned payer and payee id columns."""
    return clean_id(col("from_acct")), clean_id(col("to_acct"))


def with_clean_codes(transfers: DataFrame) -> DataFrame:
    """Clean both account ids and the channel, and add ``txn_day``, the flags and the currency bucket."""
    payer, payee = payer_and_payee()
    return transfers.withColumns(
        {
            "from_acct": payer,
            "to_acct": payee,
            "txn_day": col("txn_date"),
            "is_self_txn_num": codes.self_transfer_code(
                _optional_string_column(transfers, "is_self_txn")
            ),
            "is_our_bank_from": codes.own_bank_flag(
                _optional_string_column(transfers, "from_acct_type")
            ),
            "is_our_bank_to": codes.own_bank_flag(
                _optional_string_column(transfers, "to_acct_type")
            ),
            **_category_columns(transfers),
        }
    )


def with_time_fields(transfers: DataFrame) -> DataFrame:
    """Add the minute of the day, its five-minute bin and the night and peak flags."""
    minute = col("min_of_day")
    return transfers.withColumn(
        "min_of_day",
        clock.minute_of_day(_optional_string_column(transfers, "txn_time")),
    ).withColumns(
        {
            "min5_bin": clock.time_bin(minute),
            "is_night": clock.night_flag(minute),
            "is_peak": clock.peak_flag(minute),
        }
    )


def with_clipped_amounts(transfers: DataFrame, cap: float | None) -> DataFrame:
    """Clip ``txn_amt`` to plus or minus ``cap``; NaN and infinite amounts become null."""
    return transfers.withColumn("txn_amt", clip_magnitude(finite(col("txn_amt")), cap))


def to_ledger_rows(transfers: DataFrame, amount_cap: float | None = None) -> DataFrame:
    """Explode each batch or streaming transfer into a payer row and a payee row.

    Rows with a null account or day are dropped. Transfers are not deduplicated, and a
    self-transfer produces two rows for the same account. ``load_day`` is kept if present.
    """
    normalised = with_clipped_amounts(
        with_time_fields(with_clean_codes(transfers)), amount_cap
    )

    def select_by_role(payer_value: Column, payee_value: Column) -> Column:
        return when(col("is_payer"), payer_value).otherwise(payee_value)

    ledger_rows = normalised.withColumn("is_payer", explode(lit([True, False]))).select(
        select_by_role(col("from_acct"), col("to_acct")).alias("acct"),
        select_by_role(col("to_acct"), col("from_acct")).alias("counterparty"),
        select_by_role(lit("payer"), lit("payee")).alias("role"),
        "txn_day",
        "txn_amt",
        select_by_role(lit(0.0), col("txn_amt")).alias("amt_in"),
        select_by_role(col("txn_amt"), lit(0.0)).alias("amt_out"),
        "is_self_txn_num",
        select_by_role(col("is_our_bank_from"), col("is_our_bank_to")).alias(
            "is_our_bank"
        ),
        "channel_type",
        "currency_bucket",
        *TIME_FIELDS,
        *(["load_day"] if "load_day" in transfers.columns else []),
    )
    return ledger_rows.where("acct IS NOT NULL AND txn_day IS NOT NULL")


def get_ledger_accounts(transfers: DataFrame) -> DataFrame:
    """Return every distinct ``acct`` that has a ledger row."""
    return to_ledger_rows(transfers).select("acct").distinct()


def find_skewed_accounts(transfers: DataFrame) -> KeyDistribution:
    """Detect hot keys: accounts with too many transfers to process in one task."""
    return KeyDistribution.sample(transfers, *payer_and_payee())


def build_account_ledger(
    transfers: DataFrame, amount_cap: float | None = None
) -> KeyedRows:
    """Return the ledger keyed by account, with amounts clipped at ``amount_cap`` if provided."""
    return _build_keyed_ledger(transfers, amount_cap, find_skewed_accounts(transfers))


def build_clipped_ledger(
    transfers: DataFrame, quantile: float = AMOUNT_QUANTILE
) -> KeyedRows:
    """Return the ledger keyed by account, with amounts clipped at a cap fitted on ``transfers``."""
    cap, key_distribution = run_concurrently(
        transfers.sparkSession,
        [
            lambda: fit_amount_cap(transfers, quantile),
            lambda: find_skewed_accounts(transfers),
        ],
    )
    return _build_keyed_ledger(transfers, cap, key_distribution)


def fit_amount_cap(
    transfers: DataFrame, quantile: float = AMOUNT_QUANTILE
) -> float | None:
    """Return the exact quantile of all absolute amounts, or None if no row has an amount."""
    (quantile_values,) = exact_quantiles(transfers, [F.abs("txn_amt")], [quantile])
    cap = quantile_values[0] if quantile_values else None
    log.info("amounts are clipped at plus or minus %s", cap)
    return cap


def get_distinct_categories(transfers: DataFrame) -> DataFrame:
    """Return all distinct (``prefix``, ``category``) pairs, uncapped, including those in rows the ledger drops."""
    unknown_channel = create_small_dataframe(
        transfers.sparkSession,
        [("chan", codes.UNKNOWN_CHANNEL)],
        "prefix string, category string",
    )
    return unknown_channel.union(
        transfers.select(explode(_category_map_by_prefix(transfers)))
    ).distinct()


def fit_vocabulary(transfers: DataFrame) -> Vocabulary:
    """Fit the category vocabulary on the full table, which must not exceed ``MAX_CHANNELS`` channels."""
    return _collect_vocabulary(get_distinct_categories(transfers))


@dataclass(frozen=True)
class TransferProfile:
    """Parameters fitted on the full transfer table that must stay fixed for features to be comparable."""

    amount_cap: float | None
    vocabulary: Vocabulary


def build_ledger_with_profile(
    transfers: DataFrame,
    quantile: float = AMOUNT_QUANTILE,
    profile: TransferProfile | None = None,
) -> tuple[KeyedRows, TransferProfile]:
    """Return the clipped ledger with its amount cap and vocabulary, fitting both unless ``profile`` is provided."""
    if profile:
        return build_account_ledger(transfers, profile.amount_cap), profile
    cap, vocabulary, key_distribution = run_concurrently(
        transfers.sparkSession,
        [
            lambda: fit_amount_cap(transfers, quantile),
            lambda: fit_vocabulary(transfers),
            lambda: find_skewed_accounts(transfers),
        ],
    )
    return _build_keyed_ledger(transfers, cap, key_distribution), TransferProfile(
        cap, vocabulary
    )


def aggregate_account_volumes(ledger: KeyedRows) -> DataFrame:
    """Compute ``last_txn_day`` and the row count, ``tx_cnt``, for each account in the ledger."""
    return (
        ledger.rows()
        .groupBy("acct")
        .agg(F.max("txn_day").alias("last_txn_day"), count("*").alias("tx_cnt"))
    )


def build_ledger_with_volumes(
    transfers: DataFrame, quantile: float = AMOUNT_QUANTILE
) -> tuple[KeyedRows, TransferProfile, DataFrame]:
    """Return the ledger, profile and account volumes, computing volumes, hot keys and categories in one pass."""
    account_entries = [
        struct(lit("acct").alias("key"), account_id.alias("value"))
        for account_id in payer_and_payee()
    ]
    entries = transfers.select(
        inline(
            concat(
                array(*account_entries), map_entries(_category_map_by_prefix(transfers))
            )
        ),
        "txn_date",
    )
    counts = entries.groupBy("key", "value").agg(
        F.max("txn_date").alias("last_txn_day"), count("txn_date").alias("tx_cnt")
    )
    cap, checkpointed_counts = run_concurrently(
        transfers.sparkSession,
        [lambda: fit_amount_cap(transfers, quantile), lambda: checkpoint(counts)],
    )

    accounts = checkpointed_counts.where(
        "key = 'acct' AND value IS NOT NULL AND tx_cnt > 0"
    )
    volumes = accounts.selectExpr("value AS acct", "last_txn_day", "tx_cnt")
    categories = checkpointed_counts.where("key <> 'acct'").select("key", "value")
    account_counts = volumes.select("acct", "tx_cnt")
    vocabulary, key_distribution = run_concurrently(
        transfers.sparkSession,
        [
            lambda: _collect_vocabulary(categories),
            lambda: KeyDistribution.from_counts(account_counts),
        ],
    )
    return (
        _build_keyed_ledger(transfers, cap, key_distribution),
        TransferProfile(cap, vocabulary),
        volumes,
    )


def get_max_txn_day(transfers: DataFrame) -> int | None:
    """Return the latest transaction day in the table, including rows without account ids."""
    return transfers.agg(F.max("txn_date")).first()[0]


def _build_keyed_ledger(
    transfers: DataFrame, amount_cap: float | None, key_distribution: KeyDistribution
) -> KeyedRows:
    """Split the ledger into hot and regular keys. The hot-key scan filters transfers before normalising them."""
    ledger = KeyedRows.split(
        to_ledger_rows(transfers, amount_cap), "acct", key_distribution
    )
    if ledger.hot is None:
        return ledger
    payer, payee = payer_and_payee()
    hot_transfers = transfers.where(
        key_distribution.is_hot(payer) | key_distribution.is_hot(payee)
    )
    return replace(
        ledger,
        hot=to_ledger_rows(hot_transfers, amount_cap).where(
            key_distribution.is_hot(col("acct"))
        ),
    )


def _collect_vocabulary(categories: DataFrame) -> Vocabulary:
    """Collect distinct (prefix, category) pairs to the driver as a `Vocabulary`."""
    pairs = categories.orderBy(*categories.columns).take(
        MAX_CHANNELS + len(codes.KNOWN_CURRENCIES) + 2
    )
    channels = {category for prefix, category in pairs if prefix == "chan"} | {
        codes.UNKNOWN_CHANNEL
    }
    if len(channels) > MAX_CHANNELS:
        raise ValueError(
            f"channel_type has over {MAX_CHANNELS} values, too many for a feature column each"
        )
    return Vocabulary(
        tuple(sorted(channels)),
        tuple(category for prefix, category in pairs if prefix == "ccy"),
    )


def _category_map_by_prefix(transfers: DataFrame) -> Column:
    categories = _category_columns(transfers)
    return map_from_arrays(
        lit([*CATEGORY_COLUMNS]), array(*map(categories.get, CATEGORY_COLUMNS.values()))
    )


def _category_columns(transfers: DataFrame) -> dict[str, Column]:
    return {
        "currency_bucket": codes.currency_bucket(
            _optional_string_column(transfers, "currency_type")
        ),
        "channel_type": codes.channel_or_unknown(
            _optional_string_column(transfers, "channel_type")
        ),
    }


def _optional_string_column(transfers: DataFrame, name: str) -> Column:
    """Return an optional column cast to string, or a null literal if the column is missing."""
    return (col(name) if name in transfers.columns else lit(None)).cast("string")
