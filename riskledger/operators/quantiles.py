"""Exact quantiles of columns that are too large to sort or to collect in one task.

Spark's ``percentile`` merges all distinct values in a single task. Here a coarse histogram locates
the bucket containing each target rank, and only those buckets are subdivided until the value is
known. Each pass shuffles only bucket counts; two passes handle millions of rows and each
additional pass narrows a bucket 4,096-fold. Duplicate values always fall into a single bucket.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    log2,
    posexplode,
    signum,
    when,
)

from riskledger.functions.numeric import finite
from riskledger.small_tables import create_small_dataframe

BUCKETS_PER_DOUBLING = 16
# Adding this offset makes log2(abs(x)) positive for every non-zero double.
EXPONENT_OFFSET = 1100
SUBDIVISIONS = 4096


class _Bucket(NamedTuple):
    """A histogram bucket of one column's values from ``low`` to ``high``, covering consecutive ranks."""

    column_no: int
    first_rank: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def exact_quantiles(
    df: DataFrame, columns: Sequence[Column | str], levels: Sequence[float]
) -> list[tuple[float, ...] | None]:
    """Return each column's quantiles at ``levels``, or None for a column without finite values.

    Quantile ``q`` of ``n`` ascending values lies at the 0-based position ``q * (n - 1)`` and is
    linearly interpolated between the two adjacent values.
    """
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(f"quantile levels must lie in [0, 1], got {list(levels)}")
    if not columns:
        return []
    values = df.select(
        posexplode(array(*columns).cast("array<double>")).alias("column_no", "value")
    )
    values = values.where(finite(col("value")).isNotNull())

    histograms = _build_coarse_histograms(values)
    positions = {
        column_no: [
            Fraction(str(level)) * (sum(bucket.size for bucket in buckets) - 1)
            for level in levels
        ]
        for column_no, buckets in histograms.items()
    }
    targets = {
        (column_no, rank): _find_bucket_for_rank(rank, histograms[column_no])
        for column_no, column_positions in positions.items()
        for position in column_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    values_by_rank = _find_values_at_ranks(values, targets)

    def interpolate(column_no: int, position: Fraction) -> float:
        lower = Fraction(values_by_rank[column_no, math.floor(position)])
        upper = Fraction(values_by_rank[column_no, math.ceil(position)])
        return float(lower + (upper - lower) * (position % 1))

    return [
        (
            tuple(interpolate(column_no, position) for position in positions[column_no])
            if column_no in positions
            else None
        )
        for column_no in range(len(columns))
    ]


def _find_values_at_ranks(
    values: DataFrame, targets: dict[tuple[int, int], _Bucket]
) -> dict[tuple[int, int], float]:
    """Subdivide the bucket of every target (column, rank) until its bounds determine the value."""
    while unresolved := {
        bucket for (_, rank), bucket in targets.items() if bucket.value_at(rank) is None
    }:
        sub_buckets = _subdivide(values, sorted(unresolved))
        targets = {
            (column_no, rank): _find_bucket_for_rank(
                rank, sub_buckets.get(bucket, [bucket])
            )
            for (column_no, rank), bucket in targets.items()
        }
    return {
        (column_no, rank): bucket.value_at(rank)
        for (column_no, rank), bucket in targets.items()
    }


def _build_coarse_histograms(values: DataFrame) -> dict[int, list[_Bucket]]:
    """Bucket every column on a logarithmic scale, so its range need not be known in advance."""
    magnitude = floor((log2(F.abs("value")) + EXPONENT_OFFSET) * BUCKETS_PER_DOUBLING)
    cell_stats = _count_cells(values, "column_no", signum("value") * magnitude)
    return {
        column_no: _build_ranked_buckets(column_no, 0, cells)
        for column_no, cells in cell_stats.items()
    }


def _subdivide(
    values: DataFrame, buckets: list[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split large buckets into equal-width sub-buckets, and small ones into their distinct values."""
    bounds = create_small_dataframe(
        values.sparkSession,
        [(i, *bucket) for i, bucket in enumerate(buckets)],
        "parent int, column_no int, first_rank long, size long, low double, high double",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    with_bounds = values.join(broadcast(bounds), "column_no")
    equal_width_bin = floor((value - low) / (high - low) * SUBDIVISIONS)
    cell_key = when(col("size") <= SUBDIVISIONS, value).otherwise(equal_width_bin)
    cell_stats = _count_cells(
        with_bounds.where(value.between(low, high)), "parent", cell_key
    )
    return {
        bucket: _build_ranked_buckets(
            bucket.column_no, bucket.first_rank, cell_stats[i]
        )
        for i, bucket in enumerate(buckets)
    }


def _count_cells(
    values: DataFrame, group_col: str, cell_key: Column
) -> dict[int, list[tuple[float, float, int]]]:
    """Return the (min, max, count) of each histogram cell, keyed by group."""
    summary = values.groupBy(group_col, cell_key).agg(
        F.min("value"), F.max("value"), count("*")
    )
    cell_stats = defaultdict(list)
    for group_id, _, low, high, size in summary.collect():
        cell_stats[group_id].append((low, high, size))
    return cell_stats


def _build_ranked_buckets(
    column_no: int, first_rank: int, cells: list[tuple[float, float, int]]
) -> list[_Bucket]:
    buckets = []
    for low, high, size in sorted(cells):
        buckets.append(_Bucket(column_no, first_rank, size, low, high))
        first_rank += size
    return buckets


def _find_bucket_for_rank(rank: int, buckets: list[_Bucket]) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]
