"""Point-in-time lookback windows over each account's ledger rows before its anchor day."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, floor, sequence, when

from riskledger.functions.days import days_between
from riskledger.operators.skew import KeyedRows, prefilter_by_keys
from riskledger.settings import WINDOW_DAYS, FeatureSettings

log = logging.getLogger(__name__)

# An effectively unbounded lookback: it covers the gap between any two day numbers.
ALL_HISTORY = 2**32
# Stored history is prefiltered by account and by periods of this many days.
PERIOD_DAYS = 16


def filter_lookback_window(
    ledger: KeyedRows, keys: DataFrame, window_days: Column | int = WINDOW_DAYS
) -> KeyedRows:
    """Filter to the rows from 1 to ``window_days`` days before each key's ``event_day``.

    The anchor day is always excluded. The result has the columns of both inputs plus
    ``delta_days``, the number of days before the anchor.
    """
    delta = days_between("txn_day", "event_day")
    return ledger.restrict(keys).transform(
        lambda df: df.where(delta.between(1, window_days)).withColumn(
            "delta_days", delta.try_cast("int")
        )
    )


def filter_latest_window(
    ledger: KeyedRows, window_days: int = WINDOW_DAYS, accounts: DataFrame | None = None
) -> KeyedRows:
    """Filter each account's rows to the ``window_days`` days ending on its last transaction day.

    If a DataFrame of distinct ``accounts`` is provided, only those accounts are kept.
    """
    if accounts is not None:
        ledger = ledger.restrict(accounts.select("acct"))
    in_window = days_between("txn_day", "last_txn_day") < window_days
    return ledger.with_key_max("txn_day", "last_txn_day").transform(
        lambda df: df.where(in_window)
    )


def prefilter_history(
    history: DataFrame, anchors: DataFrame, window_days: int
) -> DataFrame:
    """Prefilter stored history to roughly the lookback windows of materialised ``anchors``, without a shuffle.

    Each account is matched only on the periods that overlap its own window, so a dormant account's
    old window doesn't retain old rows for every other account.
    """
    window_start, window_end = (
        col("event_day").cast("long") - days for days in (window_days, 1)
    )
    num_anchors, earliest_day = anchors.agg(count("*"), F.min(window_start)).first()
    periods = explode(
        sequence(floor(window_start / PERIOD_DAYS), floor(window_end / PERIOD_DAYS))
    )
    filter_keys = anchors.select("acct", periods.alias("period"))
    recent = history.where(col("txn_day") >= (earliest_day or 0))
    recent = recent.withColumn("period", floor(col("txn_day") / PERIOD_DAYS))
    return prefilter_by_keys(
        recent, filter_keys, num_anchors * (window_days // PERIOD_DAYS + 2)
    ).drop("period")


def choose_window(
    ledger: KeyedRows, keys: DataFrame, settings: FeatureSettings, dataset_name: str
) -> int:
    """Choose one lookback for all keys in a dataset: the default window, the wider window, or ``ALL_HISTORY``.

    The lookback is widened only if it is empty for every key; an individual inactive account just
    gets an empty window. ``keys`` must contain ``event_day`` and the account's ``last_txn_day``.
    """
    min_gap = _find_min_gap_days(ledger, keys, settings.window_days) or ALL_HISTORY
    if min_gap <= settings.window_days:
        return settings.window_days
    fallback_days = (
        settings.wider_window_days
        if min_gap <= settings.wider_window_days
        else ALL_HISTORY
    )
    log.warning(
        "no %s account has a transfer in the %d days before its anchor; looking back over %s instead",
        dataset_name,
        settings.window_days,
        "all history" if fallback_days == ALL_HISTORY else f"{fallback_days} days",
    )
    return fallback_days


def _find_min_gap_days(
    ledger: KeyedRows, keys: DataFrame, early_exit_days: int
) -> int | None:
    """Return the minimum gap in days from a row to its later anchor, or any gap up to ``early_exit_days``.

    For anchors after the account's last transaction day, the gap comes directly from ``keys``,
    which almost always avoids a ledger scan.
    """
    gap = days_between("last_txn_day", "event_day")
    min_known_gap, num_unresolved = keys.agg(
        F.min(when(gap >= 1, gap)), count_if(gap < 1)
    ).first()
    if not num_unresolved or (
        min_known_gap is not None and min_known_gap <= early_exit_days
    ):
        return min_known_gap
    prior_rows = filter_lookback_window(
        ledger, keys.select("acct", "event_day"), ALL_HISTORY
    ).rows()
    return prior_rows.agg(F.min("delta_days")).first()[0]
