"""Backfill point-in-time features for every account as of the end of each active day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lag, lead, lit, when

from riskledger.functions.days import day_after
from riskledger.functions.numeric import safe_divide
from riskledger.operators.skew import KeyedRows
from riskledger.settings import WINDOW_DAYS

SUM_COLUMNS = ("tx_cnt", "amt_in_sum", "amt_out_sum", "night_cnt", "timed_cnt")


def compute_rolling_features(
    ledger: KeyedRows, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row per account and active day, aggregated over the ``window_days`` days ending on that day.

    ``event_day`` is the following day. Rows are not duplicated across overlapping windows, and
    window functions see at most one row per day, regardless of the account's transaction volume.
    """
    return ledger.aggregate(
        lambda df: _aggregate_rolling_window(
            _aggregate_daily_changes(df, window_days), window_days
        )
    )


def _aggregate_daily_changes(df: DataFrame, window_days: int) -> DataFrame:
    """Aggregate by account and day, adding ``ctp_change``: the net change in the window's distinct counterparties.

    A counterparty enters the window on an active day with no activity in the preceding ``window_days``
    days, and exits ``window_days`` after an active day unless it is active again by then.
    """
    day = col("day")
    pair_totals = df.groupBy(
        "acct", "counterparty", col("txn_day").cast("long").alias("day")
    ).agg(
        count("*").alias("tx_cnt"),
        F.sum("amt_in").alias("amt_in_sum"),
        F.sum("amt_out").alias("amt_out_sum"),
        F.sum("is_night").alias("night_cnt"),
        count("is_night").alias("timed_cnt"),
        F.max("txn_amt").alias("amt_max"),
    )

    def is_boundary(gap: Column) -> Column:
        return col("counterparty").isNotNull() & coalesce(gap > window_days, lit(True))

    pair_window = Window.partitionBy("acct", "counterparty").orderBy("day")
    previous_day = lag("day").over(pair_window)
    next_day = lead("day").over(pair_window)
    flagged = pair_totals.withColumns(
        {
            "enters": is_boundary(day - previous_day),
            "leaves": is_boundary(next_day - day),
        }
    )
    is_exit = col("is_exit")
    events = flagged.withColumn("is_exit", explode(lit([False, True]))).where(
        "leaves OR NOT is_exit"
    )
    return events.groupBy(
        "acct", when(is_exit, day + window_days).otherwise(day).alias("day")
    ).agg(
        F.sum(when(is_exit, -1).otherwise(col("enters").cast("int"))).alias(
            "ctp_change"
        ),
        F.max(when(~is_exit, col("amt_max"))).alias("amt_max"),
        *[F.sum(when(~is_exit, col(name))).alias(name) for name in SUM_COLUMNS],
    )


def _aggregate_rolling_window(daily_totals: DataFrame, window_days: int) -> DataFrame:
    account_window = Window.partitionBy("acct").orderBy("day")
    rolling_window = account_window.rangeBetween(1 - window_days, Window.currentRow)

    def rolling_sum(name: str) -> Column:
        return coalesce(F.sum(name).over(rolling_window), lit(0))

    active = daily_totals.withColumn(
        "uniq_ctp", F.sum("ctp_change").over(account_window)
    ).where("tx_cnt IS NOT NULL")
    return active.select(
        "acct",
        day_after(col("day").cast("int")).alias("event_day"),
        rolling_sum("tx_cnt").alias("tx_cnt"),
        count("*").over(rolling_window).alias("active_days"),
        "uniq_ctp",
        rolling_sum("amt_in_sum").alias("amt_in_sum"),
        rolling_sum("amt_out_sum").alias("amt_out_sum"),
        coalesce(F.max("amt_max").over(rolling_window), lit(0.0)).alias("amt_max"),
        safe_divide(rolling_sum("night_cnt"), rolling_sum("timed_cnt")).alias(
            "night_ratio"
        ),
    )
