"""Approximate queries that run in a single low-cost pass with documented error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.models.fusion import first_stage_scores
from riskledger.operators import sketches
from riskledger.operators.ledger import to_ledger_rows
from riskledger.sources.tables import read_feature_table, read_table
from riskledger.workspace import checkpoint, stage


def approx_amount_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the amount cap with a rank error of at most 0.01%."""
    return sketches.estimate_amount_cap(read_table(spark, folder, "transfers"))


def approx_feature_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the caps for all capped features in one pass, with a rank error of at most 0.05%."""
    return sketches.estimate_feature_caps(
        read_feature_table(spark, folder, "train_features")
    )


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per account and day, and estimate distinct counterparties from the stored sketches."""
    daily_sketches = sketches.build_daily_counterparty_sketches(
        to_ledger_rows(read_table(spark, folder, "transfers"))
    )
    return sketches.estimate_counterparties(
        stage(daily_sketches, "counterparty-sketches")
    )


def approx_hub_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter accounts with at least 0.1% of ledger rows, without counting rows for every account."""
    return sketches.estimate_hubs(
        to_ledger_rows(read_table(spark, folder, "transfers"))
    )


def approx_flag_top_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag approximately the top 6.7% of accounts using a single reusable score threshold."""
    scores = checkpoint(first_stage_scores(read_table(spark, folder, "member_scores")))
    return sketches.flag_by_threshold(
        scores, "score", sketches.estimate_flag_threshold(scores, "score")
    )


def approx_fold_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the per-fold and overall AUC to within 0.002."""
    return sketches.estimate_fold_auc(
        read_table(spark, folder, "holdout_scores"), "score"
    )
