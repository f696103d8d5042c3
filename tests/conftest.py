"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskledger.operators.skew import HOT_KEY_SETTING
from riskledger.queries.models import TREE_LIMIT_SETTING
from riskledger.session import start_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many tiny jobs, for which the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Keeps the model queries fast; tests that need the full tree limit unset this.
            TREE_LIMIT_SETTING: "100",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def table_flag(awkward_tables: str) -> Callable[[str], str]:
    """Return a function that builds the command-line option for an edge-case table's path."""
    return lambda name: f"--{name.replace('_', '-')}={awkward_tables}/{name}.parquet"


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of one test; a value of None unsets the key."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value))

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        set_conf(key, value)

    yield override_conf
    for key, value in original_conf.items():
        set_conf(key, value)


@pytest.fixture
def as_at_scale(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force large-table code paths on small tables: hot-key handling, shuffle joins and many partitions."""
    configure(HOT_KEY_SETTING, 40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr("riskledger.operators.skew.MAX_BROADCAST_ROWS", 0)
