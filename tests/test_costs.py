"""Test how many rows the jobs scan and shuffle."""

import pytest

from riskledger.operators.skew import prefilter_by_keys
from riskledger.plans.daily_updates import DailyTotals, StoredInferenceFeatures
from riskledger.plans.feature_job import build_feature_set
from riskledger.sources.tables import read_table
from tests.event_log import counted_rows


@pytest.fixture
def large_batches(configure, monkeypatch):
    """Disable broadcast joins to simulate batches with too many keys to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("riskledger.operators.skew.MAX_BROADCAST_ROWS", 0)


def history(spark, days):
    """Generate daily transfers from 50 accounts, each to a new payee, for the ``days`` days before day 1,000."""
    exprs = [
        "string(id % 50) AS from_acct",
        "concat('payee', id) AS to_acct",
        "int(999 - id div 50) AS txn_date",
    ]
    return spark.range(50 * days).selectExpr(
        *exprs, "1D AS txn_amt", "'10:00' AS txn_time", "999 AS load_day"
    )


def create_incremental_batch(spark):
    """Create a transfer for each of the 50 accounts, plus a late-arriving one between two dormant accounts."""
    exprs = [
        "string(id) AS from_acct",
        "concat('new', id) AS to_acct",
        "if(id < 50, 1000, 1) AS txn_date",
    ]
    return spark.range(51).selectExpr(
        *exprs, "1D AS txn_amt", "'10:00' AS txn_time", "1000 AS load_day"
    )


def test_incremental_merge_does_not_scan_stored_totals(spark, tmp_path):
    totals = DailyTotals(spark, str(tmp_path / "totals"))
    totals.initialise(history(spark, 200), through_load_day=999)
    with counted_rows(spark, tmp_path / "events") as counts:
        totals.merge(create_incremental_batch(spark), 1000)
    assert (counts["scanned"], counts["shuffled"]) == (0, 102)


@pytest.mark.usefixtures("large_batches")
def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_keys(spark.range(200_000), spark.range(5_000), 5_000)
    assert filtered_df.where("id < 5000").count() == 5_000
    assert filtered_df.count() < 5_500


def test_feature_stage_scans_transfers_at_most_five_times(
    spark, medium_tables, tmp_path
):
    tables = [
        read_table(spark, medium_tables, name)
        for name in ("transfers", "alerts", "predict_list")
    ]
    with counted_rows(spark, tmp_path / "events") as counts:
        build_feature_set(*tables)
    assert 1 <= counts["scanned"] // tables[0].count() <= 5


def test_stored_features_compute_last_txn_day_only_for_predict_accounts(
    spark, tmp_path
):
    feature_store = StoredInferenceFeatures(spark, str(tmp_path / "stored"))
    with counted_rows(spark, tmp_path / "events") as counts:
        feature_store.initialise(
            history(spark, 200),
            spark.range(7, 8).selectExpr("string(id) AS acct"),
            through_load_day=999,
        )
    assert counts["shuffled"] < 1_000
    assert [(row.acct, row.tx_cnt) for row in feature_store.read().frame.collect()] == [
        ("7", 60)
    ]
