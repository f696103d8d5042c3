"""Skew-aware joins and aggregations that stay parallel when a few keys dominate a table.

Rows of non-hot keys are shuffled once by key, and all later per-key work is partition-local. Rows of
hot keys, such as a bill collector's account, are never shuffled by key: they stay in their input
partitions, are joined through a small broadcast and are reduced by partial aggregation.
Both subsets run the same code, so the split changes the query plan but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskledger.settings import SEED

# Config key for the minimum row count at which a key is considered hot.
HOT_KEY_SETTING = "spark.riskledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# Any key beyond this limit holds under a ten-thousandth of the rows and is treated as non-hot.
MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key exactly at the hot-key threshold.
MIN_SAMPLE_HITS = 100
# With ids of up to 64 characters, a lookup table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 250_000
# Per-key work on this many rows fits into a few hundred megabytes, so tasks avoid spilling.
ROWS_PER_TASK = 500_000
# The Bloom filter uses one 64-bit word per two keys, up to this many words: 64 MB as broadcast rows.
MAX_FILTER_WORDS = 1 << 22
FILTER_BITS_PER_KEY = 5

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyDistribution:
    """A table's hot keys and its approximate hot and non-hot row counts (0 if small or unknown)."""

    hot_keys: tuple[str | int, ...] = ()
    ordinary_rows: int = 0
    hot_rows: int = field(default=0, compare=False)

    @classmethod
    def sample(cls, df: DataFrame, *keys: Column | str) -> KeyDistribution:
        """Estimate the distribution of the pooled values of the given key columns from a small sample."""
        threshold = _get_hot_key_threshold(df.sparkSession)
        fraction = min(1.0, MIN_SAMPLE_HITS / threshold)
        sampled = (
            df.sample(fraction, SEED)
            .select(explode(array(*keys)).alias("key"))
            .dropna()
        )
        frequent_keys = (
            sampled.rollup("key").count().where(col("count") >= threshold * fraction)
        )
        key_counts = dict(
            frequent_keys.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS).collect()
        )
        total_count = key_counts.pop(None, 0)
        hot_count = sum(key_counts.values())
        return cls(
            tuple(key_counts),
            int((total_count - hot_count) / fraction),
            int(hot_count / fraction),
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> KeyDistribution:
        """Read the exact distribution from a stored table with two columns: key and row count."""
        counts = counts.toDF("key", "rows")
        hot_key = when(
            col("rows") >= _get_hot_key_threshold(counts.sparkSession), col("key")
        ).alias("key")
        totals = counts.groupBy(hot_key).agg(F.sum("rows").alias("rows"))
        key_counts = dict(
            totals.orderBy(desc("rows"), "key").limit(MAX_HOT_KEYS).collect()
        )
        ordinary_rows = key_counts.pop(None, 0)
        return cls(tuple(key_counts), ordinary_rows, sum(key_counts.values()))

    def is_hot(self, key: Column) -> Column:
        """Return a predicate that is true when ``key`` is a hot key."""
        return key.isin(*self.hot_keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            default_partitions,
        )
    )


def repartition_by_key(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition a table of at most ``row_count`` rows by key, keeping partition size bounded as it grows.

    By default, adaptive query execution coalesces partitions by compressed size, but the rows take many
    times as much memory once aggregated. An explicit partition count disables that coalescing.
    """
    spark = df.sparkSession
    target_partitions = row_count // ROWS_PER_TASK
    shuffle_partitions = get_shuffle_partitions(spark)
    if target_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(max(target_partitions, shuffle_partitions), *keys)


def is_small(row_count: int) -> bool:
    """Return whether a narrow table of this many rows can be broadcast or processed by one task."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most ``row_count`` rows, if that is small enough."""
    return broadcast(lookup) if is_small(row_count) else lookup


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, lookup_size: int, how: str = "inner"
) -> DataFrame:
    """Join a lookup of at most ``lookup_size`` rows, using a broadcast join if small and a skew join otherwise."""
    if is_small(lookup_size):
        return df.join(broadcast(lookup), key, how)
    return KeyedRows.split(df, key).join(lookup, how).rows()


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Drop nearly all rows with no match in ``keys``, without shuffling ``df``. Matching rows are always kept.

    Small key sets are broadcast. Large ones use a Bloom filter of bounded size, with a false positive
    rate of about 0.1% that rises gradually beyond eight million keys.
    """
    if is_small(key_count):
        return df.join(broadcast(keys), keys.columns, "left_semi").select(*df.columns)
    key_hash = xxhash64(*keys.columns)
    word_index = (
        shiftrightunsigned("_digest", 32) % min(key_count // 2 + 1, MAX_FILTER_WORDS)
    ).alias("_word_no")
    bit_positions = [
        f"int(shiftright(_digest, {6 * i}) & 63)" for i in range(FILTER_BITS_PER_KEY)
    ]
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = (
        keys.withColumn("_digest", key_hash)
        .groupBy(word_index)
        .agg(bit_or(bitmask).alias("_word"))
    )
    probed = (
        df.withColumn("_digest", key_hash)
        .select("*", word_index)
        .join(broadcast(bloom_filter), "_word_no")
    )
    return probed.where(bitmask.bitwiseAND(col("_word")) == bitmask).select(*df.columns)


def filter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return exactly the rows with a match in ``keys``, prefiltering so that few unmatched rows are shuffled."""
    candidates = prefilter_by_keys(df, keys, key_count)
    # Use an inner join, because Spark would push a semi-join down below the Bloom filter.
    return (
        candidates
        if is_small(key_count)
        else candidates.join(keys.distinct(), keys.columns).select(*df.columns)
    )


@dataclass(frozen=True)
class KeyedRows:
    """A table split into hot-key and non-hot-key subsets.

    Attributes:
        key: The join and grouping key column.
        spread: The key distribution: hot keys and row counts.
        ordinary: The rows with non-hot keys.
        hot: The rows with hot keys; None if there are no hot keys.
        unsplit: Both subsets as a single scan, available until either is transformed.
    """

    key: str
    spread: KeyDistribution
    ordinary: DataFrame
    hot: DataFrame | None
    unsplit: DataFrame | None = None

    @classmethod
    def split(
        cls, df: DataFrame, key: str, distribution: KeyDistribution | None = None
    ) -> KeyedRows:
        """Split ``df`` into hot and non-hot rows, sampling the key distribution if none is given."""
        distribution = distribution or KeyDistribution.sample(df, key)
        if not distribution.hot_keys:
            return cls(key, distribution, df, None)
        is_hot = distribution.is_hot(col(key))
        return cls(
            key,
            distribution,
            df.where(~is_hot | col(key).isNull()),
            df.where(is_hot),
            df,
        )

    def transform(self, func: Transform) -> KeyedRows:
        """Apply a filter or projection to both subsets."""
        return self._each(func, func)

    def join(
        self, lookup: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
    ) -> KeyedRows:
        """Join a lookup table that has one row, or a small fixed number of rows, per key."""
        join_keys = [self.key, *also_on]

        def join_hot(df: DataFrame) -> DataFrame:
            return df.join(
                broadcast(lookup.where(self.spread.is_hot(col(self.key)))),
                join_keys,
                how,
            )

        return self._each(lambda df: df.join(lookup, join_keys, how), join_hot)

    def restrict(self, keys: DataFrame, key_count: int | None = None) -> KeyedRows:
        """Inner-join a narrow table of keys to keep, counting it unless ``key_count`` is given.

        Small key sets are broadcast, so that only matching rows are shuffled later. Large ones prefilter
        the rows with a Bloom filter, then use a shuffle join whose partitioning is reused downstream.
        """
        key_count = keys.count() if key_count is None else key_count
        if is_small(key_count):
            # Even a small key set can match most of the rows.
            row_count = min(
                self.spread.ordinary_rows,
                key_count * _get_hot_key_threshold(keys.sparkSession),
            )
            return replace(
                self, spread=replace(self.spread, ordinary_rows=row_count)
            ).join(broadcast(keys))
        return replace(
            self,
            ordinary=self._by_key(
                prefilter_by_keys(self.ordinary, keys.select(self.key), key_count)
            ),
        ).join(keys)

    def with_key_max(self, column: str, output_col: str) -> KeyedRows:
        """Add the per-key maximum of ``column`` to every row as ``output_col``."""
        max_expr = F.max(column)
        return self._each(
            lambda df: self._by_key(df).withColumn(
                output_col, max_expr.over(Window.partitionBy(self.key))
            ),
            lambda df: df.join(
                broadcast(df.groupBy(self.key).agg(max_expr.alias(output_col))),
                self.key,
            ),
        )

    def with_hot_rows_dealt(self) -> KeyedRows:
        """Repartition a large hot subset round-robin, for an aggregation with about one group per row.

        Otherwise each task holds the groups of all the hot rows it reads, so its memory grows with the input files.
        """
        if self.hot is None or self.spread.hot_rows <= ROWS_PER_TASK:
            return self
        num_partitions = max(
            self.spread.hot_rows // ROWS_PER_TASK + 1,
            self.hot.sparkSession.sparkContext.defaultParallelism,
        )
        return self._each(lambda df: df, lambda df: df.repartition(num_partitions))

    def aggregate(self, agg_func: Transform) -> DataFrame:
        """Run a chain of aggregations that all include the key in their grouping columns."""
        return self._each(lambda df: agg_func(self._by_key(df)), agg_func).rows()

    def rows(self) -> DataFrame:
        """Return the union of the hot and non-hot subsets."""
        if self.unsplit is not None:
            return self.unsplit
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    @contextmanager
    def cached(self) -> Iterator[KeyedRows]:
        """Cache both subsets, with non-hot rows partitioned by key, so that repeated joins don't reshuffle them."""
        persisted = self._each(
            lambda df: self._by_key(df).sortWithinPartitions(self.key).persist(),
            lambda df: df.persist(),
        )
        try:
            # The planner only uses a cache's partitioning once the cache is materialised.
            persisted.rows().count()
            yield persisted
        finally:
            persisted.transform(lambda df: df.unpersist())

    def _by_key(self, df: DataFrame) -> DataFrame:
        """Repartition by key, using more partitions than the session default if the table size requires it.

        Spark skips the shuffle if the rows already have this partitioning.
        """
        return repartition_by_key(df, self.spread.ordinary_rows, self.key)

    def _each(self, ordinary_func: Transform, hot_func: Transform) -> KeyedRows:
        hot = None if self.hot is None else hot_func(self.hot)
        return replace(
            self, ordinary=ordinary_func(self.ordinary), hot=hot, unsplit=None
        )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
