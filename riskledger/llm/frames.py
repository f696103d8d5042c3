"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, explode, lit, pmod, transform

from riskledger.operators.skew import get_shuffle_partitions


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is used for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    salt_cols: Sequence[str],
    transform_groups: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Join group aggregates onto each row, using salting to spread skewed groups across tasks.

    Rows are salted by a hash of ``salt_cols``. Each group is pre-aggregated and then replicated once per
    salt that occurs in the group. ``transform_groups`` may add columns to the aggregated DataFrame or
    filter out groups, which drops their rows. It must pass through any columns it doesn't use.
    """
    salted_df = df.withColumn(
        "salt",
        pmod(F.hash(*salt_cols), lit(4 * get_shuffle_partitions(df.sparkSession))),
    )
    groups = transform_groups(
        salted_df.groupBy(*group_cols).agg(
            *agg_exprs, collect_set("salt").alias("salts")
        )
    )
    return salted_df.join(
        groups.withColumn("salt", explode("salts")), [*group_cols, "salt"]
    ).drop("salt", "salts")


def count_by_index(
    df: DataFrame,
    iter_indices: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count the occurrences of each index that ``iter_indices`` yields across all rows.

    Counts are pre-aggregated per partition, and the result has ``size`` entries regardless of input size.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for indices in iter_indices(batch):
                np.add.at(counts, indices, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": counts[nonzero_indices]}
        )

    return sum_by_index(df.mapInArrow(count_partition, "cell long, amount long"), size)


def sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` into a dense float vector of length ``size``, indexed by ``cell``."""
    totals = df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size)
    vector[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return vector
