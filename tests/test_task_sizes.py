"""Tests that aggregation task sizes stay bounded as the input grows."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from riskledger.operators.backfill import compute_rolling_features
from riskledger.operators.features import compare_windows, compute_latest_features
from riskledger.operators.keys import compute_account_activity
from riskledger.operators.ledger import Vocabulary, build_account_ledger
from riskledger.operators.measures import summarise
from riskledger.operators.quality import find_duplicate_transfers
from riskledger.operators.skew import HOT_KEY_SETTING

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure(HOT_KEY_SETTING, 40)
    monkeypatch.setattr("riskledger.operators.skew.ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def transfers(spark):
    """Return 700 transfers in which each of 1,400 accounts appears exactly once."""
    account_exprs = ["string(id) AS from_acct", "string(id + 700) AS to_acct"]
    return spark.range(700).selectExpr(
        *account_exprs,
        "5 AS txn_date",
        "1D AS txn_amt",
        "'10:00' AS txn_time",
        "5 AS load_day",
    )


def assert_balanced_partitions(df, expected_count):
    partition_sizes = df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) < 2 * ROWS_PER_TASK


def test_rolling_features_have_balanced_partitions(transfers):
    assert_balanced_partitions(
        compute_rolling_features(build_account_ledger(transfers)), 1_400
    )


def test_compare_windows_scales_partition_count(spark, configure, transfers):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = spark.range(1_400).selectExpr(
        "string(id) AS acct", "6 AS event_day", "0 AS label"
    )
    window_features = compare_windows(build_account_ledger(transfers), keys, [7, 30])
    assert (
        ", 14), REPARTITION_BY_NUM"
        in window_features._jdf.queryExecution().executedPlan().toString()
    )
    assert window_features.where("tx_cnt = 1").count() == 2_800


def test_latest_features_have_balanced_partitions(spark, configure, transfers):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    accounts = spark.range(1_400).selectExpr("string(id) AS acct")
    assert_balanced_partitions(
        compute_latest_features(
            build_account_ledger(transfers), accounts, Vocabulary((), ())
        ).frame,
        1_400,
    )


def test_duplicate_transfers_have_balanced_partitions(transfers):
    assert_balanced_partitions(
        find_duplicate_transfers(transfers.union(transfers)), 700
    )


def test_duplicate_detection_handles_signed_zeros_nans_and_nulls(spark):
    amounts_expr = (
        "explode(array(0D, -0D, double('NaN'), -double('NaN'), null, null)) AS txn_amt"
    )
    groups = find_duplicate_transfers(
        spark.sql(f"SELECT 1 AS load_day, {amounts_expr}")
    ).collect()
    assert [group.copies for group in groups] == [2, 2, 2]


def test_filtered_account_activity_has_balanced_partitions(spark, transfers):
    active_accounts = spark.range(1_000).selectExpr("string(id) AS acct")
    assert_balanced_partitions(
        compute_account_activity(
            build_account_ledger(transfers).restrict(active_accounts)
        ),
        1_000,
    )


def test_hub_features_rebalance_single_partition_input(spark, transfers, monkeypatch):
    summarise_spy = Mock(wraps=summarise)
    monkeypatch.setattr("riskledger.operators.features.summarise", summarise_spy)
    ledger = build_account_ledger(
        transfers.drop("to_acct").selectExpr("*", "'hub' AS to_acct").coalesce(1)
    )
    (hub,) = compute_latest_features(
        ledger, spark.sql("SELECT 'hub' AS acct"), Vocabulary((), ())
    ).frame.collect()
    assert (hub.tx_cnt, hub.uniq_ctp) == (700, 700)
    hot_key_call, _ = summarise_spy.call_args_list
    assert_balanced_partitions(hot_key_call.args[0], 700)
