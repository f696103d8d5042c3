"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Let Spark clean up checkpoints from iterative and streaming jobs once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM doesn't JIT-compile methods above this size, which wide feature projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression slows down wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no session artifacts, and a class loader per session slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; the master and resource settings come from ``spark-submit``."""
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("riskledger").config(map=spark_conf).getOrCreate()
    )
