"""Test fold assignment, score calibration and feature redundancy on small synthetic datasets."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskledger.models.examples import build_cv_examples, with_folds
from riskledger.operators.feature_table import FeatureTable
from riskledger.queries import models, scores
from riskledger.settings import BoostingSettings, ScoringSettings
from riskledger.small_tables import create_small_dataframe
from tests.comparison import rows

BOOSTING = BoostingSettings(max_trees=4, max_depth=3)
SETTINGS = ScoringSettings(boosting=BOOSTING, folds=3, band_seeds=(1, 2))


def create_synthetic_accounts(spark, informative=True):
    """Create accounts where only ``signal`` predicts the label, or no feature does if ``informative`` is false."""
    rng = np.random.default_rng(3)
    signal, noise, latent = rng.normal(size=(3, 1_200))
    labels = (
        (signal if informative else latent) + 0.5 * rng.normal(size=1_200) > 1
    ).astype(int)
    accounts = [
        (f"{i:04d}", labels[i], signal[i], None if i % 9 == 0 else noise[i], 1.0)
        for i in range(1_200)
    ]
    schema = "acct string, label int, signal double, noise double, flat double"
    return FeatureTable.from_frame(create_small_dataframe(spark, accounts, schema))


@pytest.fixture(scope="module")
def examples(spark):
    return build_cv_examples(create_synthetic_accounts(spark), SETTINGS)


@pytest.mark.usefixtures("as_at_scale")
def test_folds_are_balanced_and_independent_of_row_order(spark):
    accounts_df = spark.range(1_003).selectExpr(
        "format_string('%04d', id) AS acct", "int(id < 3) AS label"
    )
    folds_df = with_folds(accounts_df, 5, seed=42)
    assignments = folds_df.toPandas()

    assert sorted(assignments[assignments.label == 0].fold.value_counts()) == [200] * 5
    assert assignments[assignments.label == 1].fold.is_unique
    assert (
        (assignments.acct < "0500")
        .groupby(assignments.fold)
        .mean()
        .between(0.35, 0.65)
        .all()
    )
    assert rows(with_folds(accounts_df.repartition(7), 5, seed=42)) == rows(folds_df)
    assert rows(with_folds(accounts_df, 5, seed=43)) != rows(folds_df)


def penalised_gradient(scores, labels, slope, intercept):
    residuals = 1 / (1 + np.exp(-(slope * scores + intercept))) - labels
    return [np.sum(residuals * scores) + slope, np.sum(residuals)]


def test_stored_scores_are_calibrated_and_fused(spark, awkward_tables):
    holdout = pd.read_parquet(f"{awkward_tables}/holdout_scores.parquet")
    member_scores = pd.read_parquet(f"{awkward_tables}/member_scores.parquet")
    mean_scores = member_scores.pivot_table("score", "acct", "stage").dropna(
        subset="fold"
    )
    calibrated = (
        scores.platt_calibration(spark, awkward_tables)
        .toPandas()
        .set_index("acct")
        .sort_index()
    )
    fused = (
        scores.fuse_scores(spark, awkward_tables)
        .toPandas()
        .set_index("acct")
        .sort_index()
    )
    ((slope, intercept),) = set(zip(calibrated.slope, calibrated.intercept))
    meta_cal = 1 / (1 + np.exp(-(slope * mean_scores.fold + intercept)))

    assert penalised_gradient(
        holdout.score, holdout.label, slope, intercept
    ) == pytest.approx([0, 0], abs=1e-9)
    assert list(calibrated.index) == list(fused.index) == list(mean_scores.index)
    np.testing.assert_allclose(calibrated.meta_cal, meta_cal)
    np.testing.assert_allclose(
        fused.final_score, 0.65 * meta_cal + 0.35 * mean_scores.band.fillna(0)
    )


def test_feature_redundancy(spark, awkward_tables):
    features = (
        pd.read_parquet(f"{awkward_tables}/train_features.parquet")
        .iloc[:, 3:]
        .fillna(0)
    )
    correlations = features.corr().mask(np.eye(features.shape[1], dtype=bool))
    valid_correlations = correlations.dropna(how="all")
    actual = (
        models.feature_redundancy(spark, awkward_tables).toPandas().set_index("feature")
    )

    assert list(actual.index) == list(features.columns)
    assert (
        actual.dropna().closest_feature.to_dict()
        == valid_correlations.abs().round(6).idxmax(axis=1).to_dict()
    )
    for feature, closest_feature, correlation in actual.dropna().itertuples():
        assert correlation == pytest.approx(
            correlations.at[feature, closest_feature], abs=1e-6
        )
    assert actual.closest_feature["tx_cnt"] == "chan_unk"
