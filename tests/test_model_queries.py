"""Test the invariants and out-of-sample accuracy of the model training queries."""

import numpy as np
import pandas as pd
import pytest
from riskledger.queries import accounts_sql, models
from tests.comparison import pairwise_auc, run_sql


@pytest.fixture(scope="module")
def labels(medium_tables):
    return (
        pd.read_parquet(f"{medium_tables}/train_features.parquet")
        .set_index("acct")
        .label
    )


@pytest.fixture(scope="module")
def predict_accounts(medium_tables):
    return sorted(pd.read_parquet(f"{medium_tables}/predict_features.parquet").acct)


@pytest.fixture(scope="module")
def positives(medium_tables):
    return run_sql(accounts_sql.POSITIVE_KEYS, medium_tables)["acct"].to_pylist()


@pytest.fixture
def result_of(spark, medium_tables):
    return lambda query: query(spark, medium_tables).toPandas()


def compute_auc(labels, scored, score_col):
    return pairwise_auc(scored.acct.map(labels).fillna(0), scored[score_col])


def assert_top_scores_flagged(scored):
    num_flagged = (67 * len(scored) + 499) // 1000
    ranked = scored.sort_values(["final_score", "acct"], ascending=[False, True])
    assert list(ranked.predict) == [1] * num_flagged + [0] * (len(scored) - num_flagged)
    assert scored.acct.is_unique
    assert scored.final_score.between(0, 1).all()


def test_weighted_stratified_folds(result_of, labels):
    folds = result_of(models.weighted_stratified_folds)
    fold_sizes = pd.crosstab(folds.fold, folds.label)
    assert sorted(folds.acct) == sorted(labels.index)
    assert set(zip(folds.label, folds.weight)) == {(1, 1.0), (0, 0.3)}
    assert list(fold_sizes.index) == [1, 2, 3, 4, 5]
    assert (fold_sizes.max() - fold_sizes.min() <= 1).all()


def test_boosted_classifier(result_of, labels, predict_accounts):
    scored = result_of(models.boosted_classifier)
    train = scored[scored.side == "train"]
    predict = scored[scored.side == "predict"]
    assert sorted(predict.acct) == predict_accounts
    assert predict.label.isna().all()
    assert compute_auc(labels, train, "score") >= 0.7
    assert compute_auc(labels, predict, "score") >= 0.65


def test_early_stopped_classifier(result_of, configure):
    configure(models.TREE_LIMIT_SETTING, 5)
    curve = result_of(models.early_stopped_classifier)
    assert list(curve.round_no) == [1, 2, 3, 4, 5]
    assert set(curve.round_limit) == {5}
    assert list(curve.index[curve.is_best]) == [curve.valid_auc.idxmax()]


def test_training_stops_100_rounds_after_best_by_default(result_of, configure):
    configure(models.TREE_LIMIT_SETTING, None)
    curve = result_of(models.early_stopped_classifier)
    (best_round,) = curve.round_no[curve.is_best]
    assert set(curve.round_limit) == {2_000}
    assert list(curve.round_no) == list(range(1, best_round + 101))
    assert curve.valid_auc.max() == curve.valid_auc[best_round - 1] >= 0.7


def test_out_of_fold_scores(result_of, labels):
    scored = result_of(models.out_of_fold_scores)
    folds = result_of(models.weighted_stratified_folds)
    assert sorted(zip(scored.acct, scored.fold)) == sorted(zip(folds.acct, folds.fold))
    assert compute_auc(labels, scored, "oof_score") >= 0.68


def test_band_ranker(result_of, predict_accounts):
    scored = result_of(models.band_ranker)
    train = scored[scored.side == "train"]
    predict = scored[scored.side == "predict"]
    assert list(train.in_band) == list(
        train.oof_score.between(*train.oof_score.quantile([0.03, 0.15]))
    )
    assert sorted(predict.acct) == predict_accounts
    assert predict.rank_score.between(0, 1).all()
    assert train.rank_score.isna().all()


def test_train_and_flag_accounts(result_of, labels, predict_accounts):
    scored = result_of(models.train_and_flag_accounts)
    assert sorted(scored.acct) == predict_accounts
    np.testing.assert_allclose(
        scored.final_score, 0.65 * scored.meta_cal + 0.35 * scored.rank_score
    )
    assert_top_scores_flagged(scored)
    assert compute_auc(labels, scored, "meta_cal") >= 0.65


def test_score_with_saved_model(result_of):
    scored = result_of(models.score_with_saved_model)
    np.testing.assert_allclose(
        scored.final_score, scored.trained_score, rtol=0, atol=1e-12
    )
    assert scored.final_score.nunique() > 100
    assert_top_scores_flagged(scored)


def test_unlabeled_weight_search(result_of, labels):
    runs = result_of(models.unlabeled_weight_search)
    summary = runs.groupby("weight_pct")[["oof_score", "oof_auc", "is_best"]].mean()
    for weight, run in runs.groupby("weight_pct"):
        assert summary.oof_auc[weight] == pytest.approx(
            compute_auc(labels, run, "oof_score")
        )
    assert summary.oof_auc.min() >= 0.65
    assert summary.oof_score.is_monotonic_decreasing
    assert list(summary.index[summary.is_best > 0]) == [summary.oof_auc.idxmax()]


def test_feature_importance(result_of):
    ranked = result_of(models.feature_importance).sort_values(
        ["auc_drop", "feature"], ascending=[False, True]
    )
    assert list(ranked.importance_rank) == list(range(1, 46))
    assert {"night_ratio", "peak_ratio", "ctp_herfindahl"} & set(ranked.feature.head(3))


def test_explain_flagged_accounts(result_of, predict_accounts):
    reasons = (
        result_of(models.explain_flagged_accounts)
        .sort_values("reason_no")
        .groupby("acct")
    )
    assert reasons.ngroups == (67 * len(predict_accounts) + 499) // 1000
    assert reasons.contribution.is_monotonic_decreasing.all()
    assert (reasons.contribution.first() > 0).all()


def test_flag_accounts_end_to_end(result_of, medium_tables, positives):
    scored = result_of(models.flag_accounts_end_to_end)
    anchors = run_sql(accounts_sql.PREDICT_ANCHORS, medium_tables).to_pandas()
    assert sorted(scored.acct) == sorted(anchors.acct)
    assert (
        scored[scored.acct.isin(anchors.acct[~anchors.seen])].final_score.nunique() == 1
    )
    assert_top_scores_flagged(scored)
    assert pairwise_auc(scored.acct.isin(positives), scored.meta_cal) >= 0.65


def test_temporal_backtest(result_of, medium_tables):
    backtest = result_of(models.temporal_backtest)
    cutoff = pd.read_parquet(f"{medium_tables}/transfers.parquet").txn_date.max() - 14
    alerts = pd.read_parquet(f"{medium_tables}/alerts.parquet")
    alerted_accounts = alerts.acct.str.strip()
    days_after_cutoff = alerts.event_date - cutoff
    assert not backtest.acct.isin(alerted_accounts[days_after_cutoff <= 0]).any()
    assert list(backtest.later_alerted) == list(
        backtest.acct.isin(alerted_accounts[days_after_cutoff.between(1, 14)])
    )
    assert_top_scores_flagged(backtest)
    assert pairwise_auc(backtest.later_alerted, backtest.meta_cal) >= 0.6
