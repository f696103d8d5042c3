"""Test that degenerate input tables produce empty or neutral results instead of errors."""

import pytest

from riskledger.queries import (
    accounts,
    accounts_sql,
    estimates,
    features,
    features_sql,
    models,
    network,
    scores,
)
from riskledger.sources.tables import ALERT_SCHEMA, TRANSFER_SCHEMA
from tests.awkward_tables import write_table
from tests.comparison import assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def bare_tables(tmp_path_factory):
    """Write tables with null amounts, times and counterparties, no valid alerts, and single-class scores."""
    data_dir = tmp_path_factory.mktemp("bare")
    transfers = [
        (payer, *[None] * 5, day, None, None, None, 9)
        for payer, day in [("a", 3), ("a", 4), ("b", 4)]
    ]
    write_table(data_dir, "transfers", TRANSFER_SCHEMA, transfers)
    write_table(data_dir, "alerts", ALERT_SCHEMA, [(1, None, 2), (2, "a", None)])
    write_table(
        data_dir,
        "predict_list",
        "line_no bigint, acct string",
        [(1, "unseen"), (2, None)],
    )
    write_table(
        data_dir,
        "holdout_scores",
        "acct string, fold int, label int, score double",
        [("a", 2, 1, 0.5)],
    )
    write_table(
        data_dir,
        "member_scores",
        "acct string, stage string, score double",
        [("a", "fold", 0.25)],
    )
    write_table(
        data_dir,
        "train_features",
        "acct string, label int, tx_cnt double, in_cnt double",
        [("a", 0, 1, 1)],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            accounts.hard_negatives, accounts_sql.HARD_NEGATIVES, id="negatives"
        ),
        pytest.param(
            features.build_feature_tables,
            features_sql.BUILD_FEATURE_TABLES,
            id="feature tables",
        ),
        pytest.param(
            features.rolling_daily_features,
            features_sql.ROLLING_DAILY_FEATURES,
            id="backfill",
        ),
    ],
)
def test_feature_queries_match_reference_sql(spark, bare_tables, query, statement):
    assert_same_rows(query(spark, bare_tables), run_sql(statement, bare_tables))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (estimates.approx_amount_cap, [(0, None)]),
        (estimates.approx_distinct_counterparties, [("a", 2, 0, 0), ("b", 1, 0, 0)]),
        (estimates.approx_fold_auc, [(0, 1, 0, None), (2, 1, 0, None)]),
        (scores.fold_auc, [(0, 1, 0, None), (2, 1, 0, None)]),
        (scores.platt_calibration, [("a", 0.25, 1.0, None, None)]),
        (scores.blend_weight_sweep, []),
        (network.transfer_components, [("a", "a", 1, 0), ("b", "b", 1, 0)]),
        (network.trace_funds_forward, []),
        (models.feature_redundancy, [("in_cnt", None, None), ("tx_cnt", None, None)]),
        (
            models.feature_importance,
            [("in_cnt", None, None, 1), ("tx_cnt", None, None, 2)],
        ),
        (models.flag_accounts_end_to_end, [("unseen", 0, 0, 0, 0)]),
        (models.temporal_backtest, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_return_neutral_results(spark, bare_tables, query, expected):
    assert rows(query(spark, bare_tables)) == expected
