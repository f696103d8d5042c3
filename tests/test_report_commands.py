"""Tests for the CLI commands that validate the data and methodology."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskledger.cli import main
from riskledger.queries import accounts_sql
from riskledger.queries.catalogue import all_queries
from riskledger.sources.tables import read_table
from tests.comparison import assert_same_rows, rows, run_sql


def test_runs_query_by_name(spark, awkward_tables, tmp_path):
    main(
        [
            "query",
            "positive_keys",
            f"--tables={awkward_tables}",
            f"--output={tmp_path}/keys",
        ],
        spark,
    )
    assert_same_rows(
        pq.read_table(tmp_path / "keys"),
        run_sql(accounts_sql.POSITIVE_KEYS, awkward_tables),
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.splitlines())


def test_docs_list_all_queries():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^- `(\w+)`", text, re.MULTILINE) == list(all_queries())
