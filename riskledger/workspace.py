"""Checkpoints and staging tables that survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors and set it as Spark's checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = (spark.conf.get(CHECKPOINT_SETTING, None) or "").rstrip("/")
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or f"{urlparse(configured_dir).path}/" not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
            return configured_dir
        if current_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="riskledger-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{ensure_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it when the context exits."""
    path = new_folder(spark, purpose)
    try:
        yield path
    finally:
        _delete(spark, path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    ensure_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in the shared directory, using any writer ``options``.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics.
    """
    return _stage_as_parquet(_scratch_paths.get(), frame, purpose, options)


@contextmanager
def scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Track the tables that `stage` creates within this context and delete them on exit.

    Yields a variant of `stage` for results that must outlive the context.
    """
    stage_in_outer_scope = partial(_stage_as_parquet, _scratch_paths.get())
    staged_paths = []
    token = _scratch_paths.set(staged_paths)
    try:
        yield stage_in_outer_scope
    finally:
        _scratch_paths.reset(token)
        for path in staged_paths:
            _delete(spark, path)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of unused shuffle files without waiting for Spark's 30-minute periodic GC.

    Spark deletes shuffle files once the plans that produced them are garbage collected. It retains
    a reference to the latest plan, so a trivial query runs first to replace it.
    """
    spark.range(1).collect()
    spark.sparkContext._jvm.System.gc()


def _stage_as_parquet(
    made: list[str] | None,
    frame: DataFrame,
    purpose: str,
    options: Mapping | None = None,
) -> DataFrame:
    spark = frame.sparkSession
    path = new_folder(spark, purpose)
    frame.write.options(**(options or {})).parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def _delete(spark: SparkSession, scratch_path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
