"""Global ordering and row numbering without moving the table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from riskledger.operators.skew import is_small
from riskledger.workspace import checkpoint


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Add 1-based row numbers as ``output_col``, sorted by ``order``, which must have no ties.

    The rows are range-partitioned, sorted and numbered within each partition, then offset by the
    preceding partitions' row counts. A sort reads its input twice, so checkpoint an expensive input first.
    """
    helper_cols = {
        "_partition": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_slot"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_partition"] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - min_row_id
        total_rows += row_count

    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_partition")]
    return NumberedRows(
        sorted_df.withColumn(output_col, col("_slot") + offset).drop(*helper_cols),
        total_rows,
    )


def take_first_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, total_rows: int
) -> DataFrame:
    """Return the first ``limit`` rows. Spark's built-in top-k ends in one task, so only small tables use it."""
    if is_small(total_rows):
        return df.orderBy(*order).limit(limit)
    return (
        add_row_numbers(checkpoint(df), order, "_place")
        .rows.where(col("_place") <= limit)
        .drop("_place")
    )


def seeded_random_order(seed: int, salt: str) -> list[Column]:
    """Return sort keys for a reproducible random order of accounts; different salts give independent orders."""
    return [xxhash64(lit(seed), lit(salt), "acct"), col("acct")]


def with_range_buckets(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition the rows into similarly sized buckets whose ids increase with ``order``.

    A running total can then be computed within each bucket and offset by the preceding buckets' sums.
    Every action resamples the bucket boundaries, so use the result in one place only.
    """
    return df.repartitionByRange(*order).withColumn(output_col, spark_partition_id())
