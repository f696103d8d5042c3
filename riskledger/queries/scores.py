"""Queries that evaluate, calibrate, blend and threshold stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskledger.models.calibration import (
    Calibrator,
    fit_calibrator,
    with_hidden_positives,
)
from riskledger.models.fusion import (
    SCORE_COLUMNS,
    compare_blend_weights,
    first_stage_scores,
    fuse,
    stage_means,
)
from riskledger.operators import decisions, metrics
from riskledger.settings import ScoringSettings
from riskledger.sources.score_files import write_decisions, write_scores
from riskledger.sources.tables import read_table
from riskledger.workspace import checkpoint, new_folder

COMPARED_BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.8, 1.0)


def fold_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each fold and overall (reported as fold 0)."""
    return metrics.fold_auc(_read_holdout_scores(spark, folder), "score")


def flag_rate_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 at flag rates up to 20%, for tuning the flag rate."""
    return metrics.flag_rate_sweep(_read_holdout_scores(spark, folder), "score")


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed alert rates by score decile."""
    return metrics.calibration_table(_read_holdout_scores(spark, folder), "score")


def quantile_band(spark: SparkSession, folder: str) -> DataFrame:
    """Select the accounts whose out-of-fold score is in the quantile band used for second-stage training."""
    banded = decisions.with_quantile_band(
        _read_holdout_scores(spark, folder), "score", ScoringSettings().band_quantiles
    )
    return banded.where("in_band").select(
        "acct", "label", "score", "band_low", "band_high"
    )


def ensemble_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Average the member models' probabilities for each account, per stage."""
    return stage_means(read_table(spark, folder, "member_scores"))


def platt_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a calibrator on out-of-fold scores and apply it to each account's mean first-stage score."""
    calibrator = _fit_holdout_calibrator(spark, folder)
    return _load_scores_with_first_stage(spark, folder).select(
        "acct",
        "fold_mean",
        calibrator.apply(col("fold_mean")).alias("meta_cal"),
        lit(calibrator.slope).cast("double").alias("slope"),
        lit(calibrator.intercept).cast("double").alias("intercept"),
    )


def estimate_hidden_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many unlabelled accounts are undetected positives, and which are most likely."""
    calibrated_score = (
        _fit_holdout_calibrator(spark, folder).apply(col("score")).alias("meta_cal")
    )
    return with_hidden_positives(
        _read_holdout_scores(spark, folder).select("acct", "label", calibrated_score)
    )


def fuse_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Blend each account's calibrated first-stage score with its second-stage score."""
    fused = fuse(
        _load_scores_with_first_stage(spark, folder),
        _fit_holdout_calibrator(spark, folder),
        ScoringSettings().blend_weight,
    )
    return fused.select("acct", *SCORE_COLUMNS)


def blend_weight_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the decisions that would change under each candidate weight for blending the two stages."""
    return compare_blend_weights(
        fuse_scores(spark, folder), COMPARED_BLEND_WEIGHTS, ScoringSettings()
    )


def flag_top_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag exactly the top 6.7% of accounts by score and write the decisions."""
    scores = checkpoint(first_stage_scores(read_table(spark, folder, "member_scores")))
    flagged = decisions.flag_top_rate(scores, "score")
    write_decisions(flagged, new_folder(spark, "decisions"))
    return flagged


def rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all scored accounts by descending risk score and write the scores in rank order."""
    ranked = decisions.rank_by_score(
        first_stage_scores(read_table(spark, folder, "member_scores")), "score"
    ).rows
    write_scores(ranked, ["score"], new_folder(spark, "ranking"))
    return ranked


def _read_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_scores")


def _fit_holdout_calibrator(spark: SparkSession, folder: str) -> Calibrator:
    return fit_calibrator(_read_holdout_scores(spark, folder), "score")


def _load_scores_with_first_stage(spark: SparkSession, folder: str) -> DataFrame:
    return ensemble_mean(spark, folder).where("fold_members > 0")
