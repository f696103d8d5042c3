"""Queries that select accounts and their anchor days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.concurrency import run_concurrently
from riskledger.operators import keys
from riskledger.operators.ledger import (
    aggregate_account_volumes,
    build_clipped_ledger,
    get_max_txn_day,
)
from riskledger.operators.skew import KeyedRows
from riskledger.settings import FeatureSettings
from riskledger.sources.tables import read_table
from riskledger.workspace import checkpoint


def account_last_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest transaction day for each account that sent or received a transfer."""
    return keys.get_last_transaction_days(read_table(spark, folder, "transfers"))


def positive_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate alerts to one labelled anchor per account, keeping the first valid alert in file order."""
    return keys.positive_keys(read_table(spark, folder, "alerts"))


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each account's full history: volume, counterparties, and time and amount dispersion."""
    return _load_account_activity(spark, folder).select("acct", *keys.ACTIVITY_COLUMNS)


def unlabeled_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return active accounts that have no valid alert, with their anchor days and activity metrics."""
    candidates = keys.get_unlabeled_candidates(
        _load_account_activity(spark, folder), positive_keys(spark, folder)
    )
    return candidates.select("acct", "event_day", *keys.ACTIVITY_COLUMNS)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Select the most active unlabelled accounts as training negatives, twenty per positive."""
    return keys.select_hard_negatives(
        *_load_ledger_and_roster(spark, folder), FeatureSettings().neg_pos_ratio
    )


def training_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training accounts (all positives and the hard negatives) with anchor days and labels."""
    ledger, candidate_keys = _load_ledger_and_roster(spark, folder)
    return keys.training_keys(
        ledger, candidate_keys, FeatureSettings().neg_pos_ratio
    ).select(*keys.KEY_COLUMNS)


def fallback_account_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of accounts whose size matches the number of positives."""
    transfers = read_table(spark, folder, "transfers")
    sample_size, max_txn_day = run_concurrently(
        spark, [positive_keys(spark, folder).count, lambda: get_max_txn_day(transfers)]
    )
    return keys.sample_accounts(
        keys.get_last_transaction_days(transfers), sample_size, max_txn_day
    )


def predict_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anchor day for each distinct account to score: the day after its last transfer."""
    transfers = read_table(spark, folder, "transfers")
    predict_list = read_table(spark, folder, "predict_list")
    anchors = keys.predict_anchors(
        predict_list,
        keys.get_last_transaction_days(transfers),
        get_max_txn_day(transfers),
    )
    return anchors.select("acct", "event_day", "seen")


def _load_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    return keys.compute_account_activity(
        build_clipped_ledger(read_table(spark, folder, "transfers"))
    )


def _load_ledger_and_roster(
    spark: SparkSession, folder: str
) -> tuple[KeyedRows, DataFrame]:
    ledger = build_clipped_ledger(read_table(spark, folder, "transfers"))
    return ledger, checkpoint(
        keys.build_candidate_keys(
            aggregate_account_volumes(ledger), positive_keys(spark, folder)
        )
    )
