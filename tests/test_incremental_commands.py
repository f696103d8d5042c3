"""Test the CLI commands that incrementally update stored tables."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskledger.cli import main
from riskledger.queries import accounts_sql, incremental_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def feed_flag(awkward_tables, tmp_path):
    def stage_feed(name):
        (tmp_path / name).mkdir()
        shutil.copy(f"{awkward_tables}/{name}.parquet", tmp_path / name)
        return f"--{name}={tmp_path / name}"

    return stage_feed


def test_update_totals_reads_table_partitioned_by_load_day(
    spark, awkward_tables, tmp_path
):
    transfers = pq.read_table(f"{awkward_tables}/transfers.parquet")
    pq.write_to_dataset(transfers, tmp_path / "deliveries", partition_cols=["load_day"])
    command = [
        "update",
        "totals",
        f"--transfers={tmp_path}/deliveries",
        f"--output={tmp_path}/totals",
    ]
    main([*command, "--load-day=129"], spark)
    main([*command, "--load-day=130", f"--snapshot={tmp_path}/snapshot"], spark)

    expected = run_sql(incremental_sql.MERGE_DAILY_ACCOUNT_TOTALS, awkward_tables)
    assert_same_rows(pq.read_table(tmp_path / "snapshot"), expected)


def test_update_features_applies_incremental_batch(
    spark, awkward_tables, table_flag, tmp_path
):
    output_args = [f"--output={tmp_path}/job", f"--snapshot={tmp_path}/snapshot"]
    main(
        [
            "update",
            "features",
            table_flag("transfers"),
            table_flag("predict_list"),
            "--load-day=130",
            *output_args,
        ],
        spark,
    )

    snapshot = pd.read_parquet(tmp_path / "snapshot")
    tx_counts = (
        run_sql(incremental_sql.REFRESH_INFERENCE_FEATURES, awkward_tables)
        .to_pandas()
        .query("feature == 'tx_cnt'")
    )
    expected = sorted(zip(tx_counts.acct, tx_counts.value, tx_counts.refreshed))
    assert (
        sorted(zip(snapshot.acct, snapshot.tx_cnt, snapshot.refreshed_on == 130))
        == expected
    )


def test_stream_alert_lookback_combines_transfers_and_alerts(
    spark, awkward_tables, feed_flag, tmp_path
):
    output_args = [f"--output={tmp_path}/job", f"--snapshot={tmp_path}/snapshot"]
    main(
        [
            "stream",
            "alert-lookback",
            feed_flag("transfers"),
            feed_flag("alerts"),
            *output_args,
        ],
        spark,
    )
    expected = run_sql(incremental_sql.STREAM_ALERT_LOOKBACK, awkward_tables)
    assert_same_rows(pq.read_table(tmp_path / "snapshot"), expected)


def test_stream_scores_with_pretrained_model(
    spark, awkward_tables, table_flag, feed_flag, tmp_path
):
    features_path = tmp_path / "features"
    model_path = tmp_path / "model"
    predict_list_arg = table_flag("predict_list")
    output_args = [f"--output={tmp_path}/job", f"--snapshot={tmp_path}/snapshot"]
    main(
        [
            "features",
            table_flag("transfers"),
            table_flag("alerts"),
            predict_list_arg,
            f"--output={features_path}",
        ],
        spark,
    )
    main(
        [
            "live-model",
            f"--features={features_path}",
            f"--output={model_path}",
            "--max-trees=2",
        ],
        spark,
    )
    main(
        [
            "stream",
            "scores",
            feed_flag("transfers"),
            f"--model={model_path}",
            predict_list_arg,
            *output_args,
        ],
        spark,
    )

    scores = pd.read_parquet(tmp_path / "snapshot")
    anchors = (
        run_sql(accounts_sql.PREDICT_ANCHORS, awkward_tables).to_pandas().query("seen")
    )
    assert sorted(zip(scores.acct, scores.event_day)) == sorted(
        zip(anchors.acct, anchors.event_day)
    )
    assert scores.score.between(0, 1).all()
