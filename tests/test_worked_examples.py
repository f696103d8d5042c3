"""Tests for reports on small datasets with hand-calculated expected results."""

from math import log, sqrt

import pytest

from riskledger.queries import features, network, scaling, scores, transfers, windows
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.tables import ALERT_SCHEMA, table_path
from tests.comparison import rows

# Account "mule" has an alert on day 20. The two largest amounts are equal, so no amounts are clipped.
TABLES = {
    "transfers": (
        "from_acct string, to_acct string, txn_amt double, txn_date int, txn_time string, load_day int",
        [
            ("victim", "mule", 100.0, 10, "23:00", 10),
            ("mule", "relay", 60.0, 10, "12:00", 10),
            ("mule", "relay", 20.0, 18, "12:00", 25),
            ("relay", "boss", 100.0, 11, "12:00", 11),
            ("relay", "shop", 5.0, 10, "12:00", 10),
            ("victim", "mule", 40.0, 70, "12:00", 70),
        ],
    ),
    "alerts": (
        ALERT_SCHEMA,
        [
            (1, "mule", 20),
            (2, " mule", 5),
            (3, None, 9),
            (4, "shop", None),
            (5, "mule", 200),
        ],
    ),
    "predict_list": (
        "line_no long, acct string",
        [(1, "victim"), (2, "relay"), (3, "unseen")],
    ),
    "train_features": (
        "acct string, label int, moved double, flat double",
        [
            ("a", 1, 3.0, 1.0),
            ("b", 1, 2.0, 1.0),
            ("c", 0, 2.0, 1.0),
            ("d", 0, 1.0, None),
        ],
    ),
    "predict_features": (
        "acct string, moved double, flat double",
        [("e", 3.0, 1.0), ("f", 4.0, 1.0)],
    ),
    "holdout_scores": (
        "acct string, fold int, label int, score double",
        [(f"{i:02d}", 1, int(i in (0, 2, 19)), (19 - i) / 20) for i in range(20)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("worked"))
    for name, (schema, records) in TABLES.items():
        create_small_dataframe(spark, records, schema).coalesce(1).write.parquet(
            table_path(tables_dir, name)
        )
    return tables_dir


def assert_rows(df, *expected):
    assert rows(df) == [pytest.approx(row, abs=1e-9) for row in expected]


def test_rolling_features_exclude_transfers_older_than_60_days(spark, folder):
    assert_rows(
        features.rolling_daily_features(spark, folder)
        .where("acct = 'mule'")
        .drop("acct"),
        (11, 2, 1, 2, 100, 60, 100, 1 / 2),
        (19, 3, 2, 2, 100, 80, 100, 1 / 3),
        (71, 2, 2, 2, 40, 20, 40, 0),
    )


def test_multi_window_features(spark, folder):
    assert_rows(
        features.multi_window_features(spark, folder)
        .where("acct = 'mule' AND window_days < 60")
        .drop("acct"),
        (7, 1, 1, 0, 20, 0, 1, 1, 0, 0),
        (30, 1, 3, 100, 80, sqrt(3200 / 3), 2, 2, 1 / 3, log(3) - 2 / 3 * log(2)),
    )


def test_daily_flow_profile(spark, folder):
    mule_profile = features.daily_flow_profile(spark, folder).where("acct = 'mule'")
    assert_rows(mule_profile, ("mule", log(2), 1 / 2, 0, 0))
    relay_profile = features.daily_flow_profile(spark, folder).where("acct = 'relay'")
    assert_rows(relay_profile, ("relay", 1.5 * log(2), 2 / 4, 1, 5 / 80))


def test_row_loaded_after_anchor_day_counts_as_leakage(spark, folder):
    assert_rows(
        windows.late_row_leakage(spark, folder).where("acct = 'mule'"),
        ("mule", 1, 20, 3, 1, 1 / 3, 20),
    )


def test_pre_anchor_activity_curve(spark, folder):
    curve = windows.pre_anchor_activity_curve(spark, folder).where("label = 1")
    assert_rows(curve, (1, 2, 1, 1, 1, 0, 20), (1, 10, 2, 1, 1, 100, 60))


def test_exposure_counts_only_alerts_before_anchor_day(spark, folder):
    exposure = network.alerted_counterparty_exposure(spark, folder)
    assert_rows(
        exposure,
        ("relay", 4, 0, 0, 0, 0),
        ("unseen", 0, 0, 0, 0, 0),
        ("victim", 1, 1, 1, 0, 40),
    )


def test_fund_tracing_requires_strictly_increasing_days(spark, folder):
    assert_rows(
        network.trace_funds_forward(spark, folder), ("boss", 11, 2), ("relay", 10, 1)
    )


def test_validate_alerts_counts_failures_per_check(spark, folder):
    assert dict(
        rows(transfers.validate_alerts(spark, folder), "check_name", "failed_rows")
    ) == {
        "no_account": 1,
        "no_day": 1,
        "repeated": 2,
        "earlier_than_anchor": 1,
        "no_transfers": 0,
        "before_first_transfer": 1,
        "long_after_last_transfer": 1,
    }


def test_feature_drift(spark, folder):
    assert_rows(
        scaling.feature_drift(spark, folder),
        ("flat", 3, 2, 0, 2),
        ("moved", 4, 2, 3 / 4, 1),
    )


def test_feature_separation(spark, folder):
    assert_rows(
        scaling.feature_separation(spark, folder),
        ("flat", 1, 1, 1 / 2),
        ("moved", 2.5, 1.5, 3.5 / 4),
    )


def test_flag_rate_sweep_rounds_half_down(spark, folder):
    assert_rows(
        scores.flag_rate_sweep(spark, folder).where("rate_permille IN (25, 26, 200)"),
        (25, 0, 0, None, 0, 0, 0),
        (26, 1, 1, 0.95, 1, 1 / 3, 2 / 4),
        (200, 4, 2, 0.8, 2 / 4, 2 / 3, 4 / 7),
    )


def test_top_decile_calibration(spark, folder):
    top_decile = scores.calibration_table(spark, folder).where("decile = 1")
    assert_rows(
        top_decile, (1, 2, 1, 0.925, 1 / 2, (0.05**2 + 0.9**2) / 2, (1 / 2) / (3 / 20))
    )


def test_estimate_hidden_positives(spark, folder):
    estimates = scores.estimate_hidden_positives(spark, folder).toPandas()
    unlabeled = estimates[estimates.label == 0]
    label_frequency = estimates.meta_cal[estimates.label == 1].mean()
    expected = (
        (1 - label_frequency)
        / label_frequency
        * unlabeled.meta_cal
        / (1 - unlabeled.meta_cal)
    ).clip(upper=1)
    assert list(unlabeled.misuse_prob) == pytest.approx(list(expected))
    assert list(estimates.iloc[0, -3:]) == pytest.approx(
        [label_frequency, expected.sum(), (expected.sum() + 3) / 20]
    )


def test_long_format_reports_support_high_cardinality_channels(spark, folder, tmp_path):
    column_exprs = [
        "'a' AS from_acct",
        "'b' AS to_acct",
        "1D AS txn_amt",
        "1 AS txn_date",
        "string(id) AS channel_type",
    ]
    spark.range(6_000).selectExpr(*column_exprs).write.parquet(
        table_path(tmp_path, "transfers")
    )
    for name in ("alerts", "predict_list"):
        spark.read.parquet(table_path(folder, name)).write.parquet(
            table_path(tmp_path, name)
        )

    counts = (
        features.category_counts_and_shares(spark, str(tmp_path))
        .groupBy("prefix", "cnt", "share")
        .count()
    )
    assert_rows(
        counts, ("ccy", 6_000, 1, 2), ("chan", 0, 0, 2), ("chan", 1, 1 / 6_000, 12_000)
    )
    assert (
        rows(windows.label_distribution(spark, str(tmp_path)), "feature_cnt")
        == [(25 + 2 * 6_002,)] * 3
    )
