"""Test flagging accounts with a frozen ensemble after each daily load."""

import pytest

from riskledger.cli import main
from riskledger.plans.daily_flags import DailyFlags
from riskledger.sources.files import HadoopFileSystem
from riskledger.sources.tables import read_table
from tests.comparison import rows


def test_interrupted_or_repeated_run_preserves_published_files(
    spark, awkward_tables, table_flag, tmp_path, monkeypatch
):
    table_args = [table_flag(name) for name in ("transfers", "alerts", "predict_list")]
    main(
        [
            "update",
            "flags",
            *table_args,
            "--load-day=129",
            f"--output={tmp_path}",
            "--max-trees=2",
        ],
        spark,
    )
    flags = DailyFlags(spark, str(tmp_path))
    decisions_path = tmp_path / "results" / "decisions.csv"
    inputs = [
        read_table(spark, awkward_tables, name)
        for name in ("transfers", "predict_list")
    ]
    original_mtime = decisions_path.stat().st_mtime_ns

    def raise_interrupted(*_):
        raise InterruptedError

    flags.run(*inputs, 129)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish_json", raise_interrupted)
        flags.run(*inputs, 130)
    assert decisions_path.stat().st_mtime_ns == original_mtime

    flags.run(*inputs, 130)
    assert rows(flags.history().select("run_day").distinct()) == [(129,), (130,)]
    with pytest.raises(ValueError, match="newer results"):
        flags.run(*inputs, 100)
