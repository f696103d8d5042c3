"""Data quality reports on the lookback windows, to review before relying on a model trained on them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from riskledger.concurrency import run_concurrently
from riskledger.functions.numeric import safe_divide, total
from riskledger.operators.lookback import (
    ALL_HISTORY,
    choose_window,
    filter_lookback_window,
)
from riskledger.operators.measures import left_join_fill_zeros
from riskledger.operators.skew import KeyedRows
from riskledger.settings import FeatureSettings
from riskledger.small_tables import create_small_dataframe

COHORTS = ("positive", "unlabeled", "predict")


def compute_cohort_sizes(window: KeyedRows, keys: DataFrame) -> DataFrame:
    """Count accounts, window rows and empty windows per cohort, including empty cohorts.

    ``keys`` contains both train and predict keys, distinguished by ``side``; predict keys have no label.
    """
    join_keys = ["acct", "side"]
    counts = left_join_fill_zeros(
        keys,
        window.rows().groupBy(*join_keys).agg(count("*").alias("tx_cnt")),
        join_keys,
    )
    cohort = (
        when(col("label") == 1, "positive")
        .when(col("label") == 0, "unlabeled")
        .otherwise("predict")
    )
    all_cohorts = create_small_dataframe(
        keys.sparkSession, zip(COHORTS), "cohort string"
    )
    return (
        counts.select(cohort.alias("cohort"), "tx_cnt")
        .unionByName(all_cohorts, allowMissingColumns=True)
        .groupBy("cohort")
        .agg(
            count("tx_cnt").alias("accounts"),
            total("tx_cnt").alias("window_rows"),
            count_if(col("tx_cnt") == 0).alias("empty_accounts"),
        )
    )


def measure_late_arrivals(window: KeyedRows, keys: DataFrame) -> DataFrame:
    """Summarise each key's late-arriving window rows: those loaded on or after its anchor day."""
    is_late = col("load_day") >= col("event_day")
    summary = (
        window.rows()
        .groupBy("acct")
        .agg(
            count("*").alias("window_rows"),
            count_if(is_late).alias("late_rows"),
            safe_divide(count_if(is_late), count("*")).alias("late_share"),
            total(when(is_late, F.abs("txn_amt"))).alias("late_amount"),
        )
    )
    return left_join_fill_zeros(keys.select("acct", "label", "event_day"), summary)


def compute_activity_curve(window: KeyedRows, keys: DataFrame) -> DataFrame:
    """Aggregate activity by label and ``delta_days``, the number of days before the anchor."""
    is_positive = col("label") == 1
    positive_count, unlabeled_count = keys.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    active_count = count_distinct("acct")
    return (
        window.rows()
        .groupBy("label", "delta_days")
        .agg(
            count("*").alias("tx_cnt"),
            active_count.alias("active_accounts"),
            safe_divide(
                active_count,
                when(is_positive, positive_count).otherwise(unlabeled_count),
            ).alias("active_share"),
            total("amt_in").alias("amt_in_sum"),
            total("amt_out").alias("amt_out_sum"),
        )
    )


def simulate_stale_windows(
    ledger: KeyedRows,
    accounts: DataFrame,
    table_last_day: int | None,
    gaps: Sequence[int],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return each account's lookback length and row count when anchored ``gap_days`` after the data ends.

    ``accounts`` has ``acct`` and ``last_txn_day``. A null ``window_days`` means all history.
    """

    def build_keys_for_gap(gap: int) -> DataFrame:
        anchor = lit(table_last_day).cast("long") + gap
        keys = accounts.select(
            lit(gap).alias("gap_days"),
            "acct",
            anchor.alias("event_day"),
            "last_txn_day",
        )
        return keys.withColumn(
            "window_days", lit(choose_window(ledger, keys, settings, "predict"))
        )

    keys_per_gap = run_concurrently(
        accounts.sparkSession, [partial(build_keys_for_gap, gap) for gap in gaps]
    )
    keys = reduce(DataFrame.unionByName, keys_per_gap)
    join_keys = ["gap_days", "acct"]
    summary = (
        filter_lookback_window(ledger, keys, col("window_days"))
        .rows()
        .groupBy(*join_keys)
        .agg(count("*").alias("tx_cnt"), F.min("txn_day").alias("first_txn_day"))
    )
    window_days = (
        nullif("window_days", lit(ALL_HISTORY)).cast("int").alias("window_days")
    )
    return (
        keys.select(*join_keys, window_days)
        .join(summary, join_keys, "left")
        .fillna(0, ["tx_cnt"])
    )
