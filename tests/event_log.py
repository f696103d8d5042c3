"""Count the rows that a block of code scans and shuffles, using a dedicated Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def counted_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the number of rows ``scanned`` from files and ``shuffled``."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    counts = Counter()
    folder.mkdir(parents=True)
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    for event in map(json.loads, (folder / "log").read_text().splitlines()):
        if event["Event"] == "SparkListenerStageCompleted":
            stage = event["Stage Info"]
            metrics = {
                metric["Name"]: metric["Value"] for metric in stage["Accumulables"]
            }
            counts["shuffled"] += metrics.get(
                "internal.metrics.shuffle.write.recordsWritten", 0
            )
            if any(rdd["Name"] == "FileScanRDD" for rdd in stage["RDD Info"]):
                counts["scanned"] += metrics.get(
                    "internal.metrics.input.recordsRead", 0
                )
