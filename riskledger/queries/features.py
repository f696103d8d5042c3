"""Queries that compute account features from transfers, as individual feature groups or full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.concurrency import run_concurrently
from riskledger.operators import features
from riskledger.operators.backfill import compute_rolling_features
from riskledger.operators.feature_table import union_train_and_predict
from riskledger.operators.keys import positive_keys
from riskledger.operators.ledger import (
    build_account_ledger,
    get_distinct_categories,
    build_clipped_ledger,
    build_ledger_with_profile,
)
from riskledger.operators.lookback import filter_latest_window
from riskledger.operators.scaling import FeatureScaler, caps_from_table
from riskledger.plans.feature_job import Cohort, run_feature_job
from riskledger.sources.deliveries import Inputs
from riskledger.sources.feature_files import FeatureMetadata
from riskledger.sources.tables import read_feature_table, read_table, table_path
from riskledger.workspace import checkpoint, new_folder

COMPARED_WINDOWS = (7, 30, 60, 90)


def money_flow_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's transfer counts, money flows and amount statistics over its last 60 days."""
    return features.compute_latest_metrics(
        build_clipped_ledger(_read_transfers(spark, folder)), features.MONEY_FLOW
    )


def behaviour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's recent active days, counterparties and self-transfer, own-bank, night and peak ratios."""
    return features.compute_latest_metrics(
        build_account_ledger(_read_transfers(spark, folder)), features.BEHAVIOUR
    )


def counterparty_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counterparty concentration metrics for each account's recent transfers."""
    return features.compute_latest_metrics(
        build_account_ledger(_read_transfers(spark, folder)),
        features.COUNTERPARTY_CONCENTRATION,
    )


def time_bin_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the distribution of each account's recent transfers across five-minute time-of-day bins."""
    return features.compute_latest_metrics(
        build_account_ledger(_read_transfers(spark, folder)), features.TIME_BIN_PROFILE
    )


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the entropy and top-category share of each account's recent channels and currencies."""
    return features.compute_latest_metrics(
        build_account_ledger(_read_transfers(spark, folder)), features.CATEGORY_PROFILE
    )


def category_counts_and_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's recent transfers for every channel and currency in the full table."""
    transfers = _read_transfers(spark, folder)
    ledger, categories = run_concurrently(
        spark,
        [
            lambda: build_account_ledger(transfers),
            lambda: checkpoint(get_distinct_categories(transfers)),
        ],
    )
    return features.count_by_category(filter_latest_window(ledger), categories)


def daily_flow_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pass-through indicators per account: bursts of activity and same-day inflows and outflows."""
    return features.compute_daily_flow_profile(
        filter_latest_window(build_clipped_ledger(_read_transfers(spark, folder)))
    )


def alerted_account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each alerted account's activity in the 60 days before its alert, for investigators."""
    positives = positive_keys(read_table(spark, folder, "alerts"))
    return features.compute_anchor_profile(
        build_clipped_ledger(_read_transfers(spark, folder)), positives
    )


def rolling_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each account's rolling 60-day features as of the end of each active day."""
    return compute_rolling_features(
        build_clipped_ledger(_read_transfers(spark, folder))
    )


def multi_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training accounts' core features over several lookback lengths for comparison."""
    cohort = Cohort.choose(
        build_clipped_ledger(_read_transfers(spark, folder)),
        read_table(spark, folder, "alerts"),
    )
    return features.compare_windows(cohort.ledger, cohort.keys, COMPARED_WINDOWS)


def assemble_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the unscaled wide feature table for the training accounts and return it in long format."""
    ledger, profile = build_ledger_with_profile(_read_transfers(spark, folder))
    table = Cohort.choose(ledger, read_table(spark, folder, "alerts")).features(
        profile.vocabulary
    )
    return table.cells().select("acct", "label", "feature", "value")


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature stage and return its scaled output tables in long format."""
    return _write_and_read_cells(spark, Inputs.from_tables(folder))


def build_dated_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature stage for all accounts in a source with string columns and calendar dates."""
    return _write_and_read_cells(
        spark,
        Inputs(
            table_path(folder, "dated_transfers"), table_path(folder, "dated_alerts")
        ),
    )


def build_inference_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write unscaled features for the listed accounts without reading alerts, and return them in long format."""
    feature_set = run_feature_job(
        spark,
        Inputs.from_tables(folder),
        new_folder(spark, "features"),
        inference_only=True,
    )
    return feature_set.predict.cells()


def scaled_inference_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the listed accounts' features with the schema and scaling that an existing model expects."""
    expected_features = read_feature_table(spark, folder, "train_features").features
    caps = caps_from_table(read_table(spark, folder, "saved_caps"), expected_features)
    train_metadata = FeatureMetadata(
        expected_features, scaler=FeatureScaler.from_caps(expected_features, caps)
    )
    output_dir = new_folder(spark, "features")
    return run_feature_job(
        spark,
        Inputs.from_tables(folder),
        output_dir,
        inference_only=True,
        like=train_metadata,
    ).predict.cells()


def _read_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transfers")


def _write_and_read_cells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    feature_set = run_feature_job(spark, inputs, new_folder(spark, "features"))
    return union_train_and_predict(
        feature_set.train.cells(), feature_set.predict.cells()
    )
