"""Queries that build and audit the lookback windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskledger.concurrency import run_concurrently
from riskledger.operators import audits
from riskledger.operators.keys import get_last_transaction_days, get_listed_accounts
from riskledger.operators.ledger import (
    build_account_ledger,
    get_distinct_categories,
    build_clipped_ledger,
    get_max_txn_day,
)
from riskledger.operators.measures import count_features
from riskledger.plans.feature_job import Cohort
from riskledger.sources.tables import read_table
from riskledger.workspace import checkpoint

# Staleness in days: fresh data, data that needs the wider lookback, and data that needs the full history.
STALE_GAPS = (1, 75, 100)


def lookback_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training account's point-in-time ledger rows from the window before its anchor day."""
    window_df = _load_training_cohort(spark, folder).window().rows()
    return window_df.select(
        "acct",
        "label",
        "event_day",
        "delta_days",
        "counterparty",
        "role",
        "txn_day",
        "txn_amt",
    )


def lookback_widening(spark: SparkSession, folder: str) -> DataFrame:
    """Show how the lookback widens when the prediction list is scored on increasingly stale data."""
    transfers = read_table(spark, folder, "transfers")
    predict_list = read_table(spark, folder, "predict_list")
    listed_accounts = get_listed_accounts(predict_list).join(
        get_last_transaction_days(transfers), "acct", "left"
    )
    ledger, accounts, max_txn_day = run_concurrently(
        spark,
        [
            lambda: build_account_ledger(transfers),
            lambda: checkpoint(listed_accounts),
            lambda: get_max_txn_day(transfers),
        ],
    )
    return audits.simulate_stale_windows(ledger, accounts, max_txn_day, STALE_GAPS)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report class balance, table sizes and empty window counts before training."""
    transfers = read_table(spark, folder, "transfers")
    ledger, category_count = run_concurrently(
        spark,
        [
            lambda: build_clipped_ledger(transfers),
            get_distinct_categories(transfers).count,
        ],
    )
    cohort = Cohort.choose(
        ledger,
        read_table(spark, folder, "alerts"),
        read_table(spark, folder, "predict_list"),
    )
    return audits.compute_cohort_sizes(cohort.window(), cohort.keys).withColumn(
        "feature_cnt", lit(count_features(category_count))
    )


def late_row_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the training windows for late-arriving transfers, loaded on or after the anchor day."""
    cohort = _load_training_cohort(spark, folder)
    return audits.measure_late_arrivals(cohort.window(), cohort.keys)


def pre_anchor_activity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the daily activity of alerted accounts and hard negatives before the anchor day."""
    cohort = _load_training_cohort(spark, folder)
    return audits.compute_activity_curve(cohort.window(), cohort.keys)


def _load_training_cohort(spark: SparkSession, folder: str) -> Cohort:
    return Cohort.choose(
        build_clipped_ledger(read_table(spark, folder, "transfers")),
        read_table(spark, folder, "alerts"),
    )
