"""Tests that query plans scale to large, skewed tables and run safely on a cluster."""

import re
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from riskledger.operators.ordering import add_row_numbers
from riskledger.operators.sketches import SKETCHES_PER_CORE, estimate_amount_cap
from riskledger.operators.skew import (
    HOT_KEY_SETTING,
    KeyedRows,
    KeyDistribution,
    get_shuffle_partitions,
)
from riskledger.queries import (
    accounts,
    features,
    files,
    scaling,
    scores,
    transfers,
    windows,
)
from riskledger.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_tables,
    ensure_shared_folder,
    stage,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    configure(HOT_KEY_SETTING, 2_000)
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 > 0 THEN string(id % 500) END AS key"
    return spark.range(0, 30_000, 1, 6).selectExpr(key_expr, "id")


def test_sampling_detects_only_hot_key(skewed):
    assert KeyDistribution.sample(skewed, "key") == KeyDistribution(
        ("hot",), pytest.approx(19_800, rel=0.1)
    )


@pytest.mark.usefixtures("as_at_scale")
def test_large_join_scales_partitions_and_shuffles_each_side_once(
    spark, skewed, plan_of
):
    keys = spark.range(500).selectExpr("string(id) AS key")
    large_table = KeyedRows.split(
        skewed, "key", KeyDistribution(ordinary_rows=10_000_000)
    )
    joined = large_table.restrict(keys).with_key_max("id", "last")
    counts = joined.aggregate(lambda df: df.groupBy("key", "last").count())
    assert re.findall(
        r"Exchange hashpartitioning\(key#\d+, (\d+)\)", plan_of(counts)
    ) == ["20", "20"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    lookup = spark.range(250).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    assert_same_rows(
        KeyedRows.split(skewed, "key").join(lookup, how).rows(),
        skewed.join(lookup, "key", how),
    )


def test_hot_key_rows_stay_distributed_across_partitions(configure, skewed):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = (
        KeyedRows.split(skewed, "key")
        .join(skewed.select("key").distinct())
        .with_key_max("id", "last")
        .rows()
    )
    partition_sizes = (
        joined.withColumn("task", spark_partition_id())
        .where("key = 'hot'")
        .groupBy("task")
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 2_000


@pytest.mark.usefixtures("as_at_scale")
def test_add_row_numbers_across_partitions(spark):
    numbered = add_row_numbers(spark.range(5_000).repartition(5), [desc("id")], "place")
    assert numbered.size == 5_000
    assert numbered.rows.where("place <> 5000 - id").isEmpty()
    assert numbered.rows.select(spark_partition_id()).distinct().count() > 1


def test_add_row_numbers_handles_empty_input(spark):
    numbered = add_row_numbers(spark.range(0), ["id"], "place")
    assert (numbered.size, numbered.rows.collect()) == (0, [])


@pytest.mark.parametrize(
    "query",
    [
        accounts.account_activity,
        features.behaviour_features,
        features.rolling_daily_features,
    ],
)
def test_account_features_use_one_scan_and_one_shuffle(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, plan_of):
    plan = plan_of(features.counterparty_concentration(spark, small_tables))
    assert "ReadSchema: struct<from_acct:string,to_acct:string,txn_date:int>" in plan
    assert "PushedFilters: [IsNotNull(txn_date)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        files.read_transfer_files,
        transfers.two_sided_ledger,
        windows.lookback_slice,
        features.category_counts_and_shares,
        scaling.feature_separation,
        scores.fold_auc,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables))
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_checkpoint_uses_configured_folder(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert checkpoint(spark.range(3)).count() == 3
    assert ensure_shared_folder(spark) == checkpoint_dir
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        ensure_shared_folder(cluster_session)


def test_temporary_shared_folder_is_deleted_on_exit(monkeypatch):
    checkpoint_dirs, exit_handlers = [None], []
    monkeypatch.setattr(
        "atexit.register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    context = SimpleNamespace(
        master="local",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    temp_dir = Path(
        ensure_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    )
    assert temp_dir.is_dir()
    for handler in exit_handlers:
        handler()
    assert not temp_dir.exists()


def test_sketch_count_is_bounded_by_parallelism(spark, plan_of):
    num_partitions = SKETCHES_PER_CORE * max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    estimate = estimate_amount_cap(
        spark.range(1, 200_001, 1, 3 * num_partitions).selectExpr(
            "double(id) AS txn_amt"
        )
    )
    assert f"Coalesce {num_partitions}\n" in plan_of(estimate)
    assert estimate.first().cap == pytest.approx(199_000, abs=20)


def test_scratch_tables_are_deleted_unless_retained(spark):
    def list_staged_tables():
        return sorted(
            path.name.split("-")[1]
            for path in Path(ensure_shared_folder(spark)).glob("trial-*")
        )

    existing_df = stage(spark.range(3), "trial-before")
    with scratch_tables(spark) as retain_outer:
        with scratch_tables(spark) as retain_inner:
            inner_result = retain_inner(
                stage(existing_df, "trial-inner"), "trial-handed"
            )
        assert list_staged_tables() == ["before", "handed"]
        result = retain_outer(inner_result, "trial-result")
    assert list_staged_tables() == ["before", "result"]
    assert result.count() == 3
