"""Distributed suffix array for finding repeated substrings in symbol sequences.

A repeat can't contain a symbol that occurs only once, so only contiguous runs of non-unique symbols (the
``stretch`` column) are indexed, and each suffix stops at the end of its run. The array is built by prefix
doubling (Manber and Myers): a suffix's ``rank`` is the number of suffixes with a smaller prefix, ``size``
is the number with an equal prefix, and each iteration doubles the prefix length. A run is excluded from
further iterations once none of its suffixes is tied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lead,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskledger.llm.documents import DOC_KEY_COLUMNS
from riskledger.llm.frames import with_group_aggregates
from riskledger.operators.skew import get_shuffle_partitions
from riskledger.workspace import stage

# Start position of a suffix; these columns also define the corpus order.
POSITION_COLUMNS = (*DOC_KEY_COLUMNS, "position")
# A symbol is a 128-bit hash.
SYMBOL_COLUMNS = ("high", "low")
# A group of tied suffixes is sorted in a single task only up to half the average row count per shuffle
# partition, clamped to these bounds. Larger groups are ranked from pre-aggregated counts.
SORTED_TIE_BOUNDS = (200, 50_000)
# The longest common prefix (LCP) search materialises its results after this many spans to keep query plans small.
SPANS_PER_STEP = 3
SCAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("rank", "symbol_id", *POSITION_COLUMNS, "lcp"), pa.int64()),
        "settled": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SuffixArray:
    """The sorted suffixes of a corpus.

    Attributes:
        suffixes: One row per position, with the final ``rank`` and ``size``, the suffix ``length``, its first
            ``symbol_id`` and ``tied_span``, the longest prefix length at which an iteration found it tied.
        ties: Maps each prefix length (1, 2, 4, ...) to the ranks of the suffixes tied at that length.
    """

    suffixes: DataFrame
    ties: dict[int, DataFrame]

    @classmethod
    def build(
        cls, symbols: DataFrame, largest_sorted_tie: int | None = None
    ) -> SuffixArray:
        """Build the suffix array from a materialised DataFrame with one symbol per position."""
        n_positions, (lower_bound, upper_bound) = symbols.count(), SORTED_TIE_BOUNDS
        band_count = math.isqrt(n_positions) + 1
        half_partition_size = n_positions // (
            2 * get_shuffle_partitions(symbols.sparkSession)
        )
        largest_sorted_tie = largest_sorted_tie or min(
            max(half_partition_size, lower_bound), upper_bound
        )
        ranked = _compute_initial_ranks(symbols, band_count)
        span = 1
        resolved_dfs, ties = [], {}
        while True:
            current_ranks = stage(_with_lookahead_rank(ranked, span), "suffix-ranks")
            resolved_dfs.append(current_ranks.where(~col("open")))
            ties[span] = current_ranks.where("tied")
            if (max_tie_size := ties[span].agg(F.max("size")).first()[0]) is None:
                break
            ranked = current_ranks.where("open AND NOT tied")
            is_small = col("size") <= largest_sorted_tie
            ranked = ranked.unionByName(_break_small_ties(ties[span].where(is_small)))
            if max_tie_size > largest_sorted_tie:
                ranked = ranked.unionByName(
                    _break_large_ties(ties[span].where(~is_small), band_count)
                )
            span *= 2
        return cls(
            reduce(DataFrame.unionByName, resolved_dfs).drop(
                "next_rank", "tied", "open"
            ),
            ties,
        )

    def longest_previous_factors(self) -> DataFrame:
        """Return the ``length`` of the longest substring at each position that also starts earlier, if any."""

        def add_first_occurrence_depth(distinct_suffixes: DataFrame) -> DataFrame:
            distinct_suffixes = stage(distinct_suffixes, "distinct-suffixes")
            entries = self._with_common_prefixes(
                distinct_suffixes.select("rank", "earliest.*")
            )
            return distinct_suffixes.join(_find_deepest_lcp_intervals(entries), "rank")

        earliest = F.min(
            struct(*POSITION_COLUMNS, "size", "symbol_id", "tied_span")
        ).alias("earliest")
        suffix_depths = with_group_aggregates(
            self.suffixes,
            ["rank"],
            [earliest],
            POSITION_COLUMNS,
            add_first_occurrence_depth,
        )
        is_first = struct(*POSITION_COLUMNS) == struct(
            *(col("earliest")[name].alias(name) for name in POSITION_COLUMNS)
        )
        length = when(is_first, col("depth")).otherwise(col("length")).cast("int")
        return suffix_depths.select(*POSITION_COLUMNS, length.alias("length")).where(
            "length > 0"
        )

    def _with_common_prefixes(self, entries: DataFrame) -> DataFrame:
        """Add ``lcp``, the length of the longest common prefix of each distinct suffix and its predecessor.

        Uses binary lifting from the longest span down: two positions match over a span if they were tied on it.
        """
        predecessors = entries.select(
            (col("rank") + col("size")).alias("rank"),
            "symbol_id",
            struct(*POSITION_COLUMNS, "tied_span").alias("other"),
        )
        current = entries.select(
            "rank", "symbol_id", struct(*POSITION_COLUMNS, "tied_span").alias("own")
        )
        pairs = stage(
            current.join(predecessors, ["rank", "symbol_id"], "left").withColumn(
                "lcp", lit(0)
            ),
            "suffix-neighbours",
        )
        max_span = when(
            col("other").isNotNull(), least("own.tied_span", "other.tied_span")
        )

        active_pairs = pairs.limit(0)
        for step, span in enumerate(sorted(self.ties, reverse=True)[1:]):
            if step and step % SPANS_PER_STEP == 0:
                active_pairs = stage(active_pairs, "common-prefixes")
            active_pairs = active_pairs.unionByName(pairs.where(max_span == span))
            for side in ("own", "other"):
                ranks = self.ties[span].select(
                    *POSITION_COLUMNS, col("rank").alias(f"{side}_rank")
                )
                join_keys = {name: col(side)[name] for name in DOC_KEY_COLUMNS} | {
                    "position": col(side)["position"] + col("lcp")
                }
                active_pairs = (
                    active_pairs.withColumns(join_keys)
                    .join(ranks, list(POSITION_COLUMNS), "left")
                    .drop(*POSITION_COLUMNS)
                )
            lcp_increment = when(col("own_rank") == col("other_rank"), span).otherwise(
                0
            )
            active_pairs = active_pairs.withColumn(
                "lcp", col("lcp") + lcp_increment
            ).drop("own_rank", "other_rank")
        all_pairs = active_pairs.unionByName(pairs.where(max_span.isNull()))
        return stage(
            all_pairs.select(
                "rank",
                "symbol_id",
                *(f"own.{name}" for name in POSITION_COLUMNS),
                "lcp",
            ),
            "suffix-array",
        )


def _compute_initial_ranks(symbols: DataFrame, band_count: int) -> DataFrame:
    """Rank the positions of non-unique symbols by symbol alone, and compute their suffix lengths."""

    def rank_symbols(counts: DataFrame) -> DataFrame:
        band = shiftright("high", 64 - band_count.bit_length())
        return _rank_groups(
            counts.where("size > 1").withColumn("rank", lit(0)), band, SYMBOL_COLUMNS
        )

    ranked = with_group_aggregates(
        symbols,
        SYMBOL_COLUMNS,
        [count("*").alias("size")],
        POSITION_COLUMNS,
        rank_symbols,
    )
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("position")
    ranked = ranked.withColumn(
        "stretch", col("position") - row_number().over(doc_window)
    )
    length = (
        F.max("position").over(Window.partitionBy(*DOC_KEY_COLUMNS, "stretch"))
        - col("position")
        + 1
    )
    ranked = ranked.withColumns(
        {"symbol_id": col("new_rank"), "length": length, "tied_span": lit(0)}
    )
    return ranked.drop(*SYMBOL_COLUMNS, "rank").withColumnRenamed("new_rank", "rank")


def _with_lookahead_rank(ranked: DataFrame, span: int) -> DataFrame:
    """Add the rank ``span`` positions ahead, and flag ``tied`` suffixes and runs that still have ties (``open``)."""
    run_window = Window.partitionBy(*DOC_KEY_COLUMNS, "stretch").orderBy("position")
    is_tied = (col("size") > 1) & (col("length") >= span)
    return ranked.withColumns(
        {
            "next_rank": lead("rank", span, -1).over(run_window),
            "tied": is_tied,
            "tied_span": when(is_tied, span).otherwise(col("tied_span")),
            "open": F.max(is_tied).over(
                run_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def _break_small_ties(tied_suffixes: DataFrame) -> DataFrame:
    tie_window = Window.partitionBy("rank").orderBy("next_rank")
    peer_window = tie_window.rangeBetween(Window.currentRow, Window.currentRow)
    return tied_suffixes.withColumns(
        {
            "rank": col("rank") + F.rank().over(tie_window) - 1,
            "size": count("*").over(peer_window),
        }
    )


def _break_large_ties(tied_suffixes: DataFrame, band_count: int) -> DataFrame:
    rank_by_lookahead = partial(
        _rank_groups, band=floor(col("next_rank") / band_count), order=["next_rank"]
    )
    ranked = with_group_aggregates(
        tied_suffixes.drop("size"),
        ["rank", "next_rank"],
        [count("*").alias("size")],
        POSITION_COLUMNS,
        rank_by_lookahead,
    )
    return ranked.drop("rank").withColumnRenamed("new_rank", "rank")


def _rank_groups(groups: DataFrame, band: Column, order: Sequence[str]) -> DataFrame:
    """Add ``new_rank``: a group's ``rank`` plus the total size of the preceding groups with that rank.

    ``band`` must be non-decreasing in ``order``. Prefix sums are computed within each band and then across
    bands, so a window partition holds at most roughly the square root of the total number of groups.
    """

    def sum_preceding_sizes(
        partition_cols: list[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("size").over(window), lit(0))

    banded = groups.withColumn("band", band)
    band_sizes = banded.groupBy("rank", "band").agg(F.sum("size").alias("size"))
    band_starts = band_sizes.select(
        "rank",
        "band",
        (col("rank") + sum_preceding_sizes(["rank"], ["band"])).alias("band_start"),
    )
    new_rank = col("band_start") + sum_preceding_sizes(["rank", "band"], order)
    return (
        banded.join(band_starts, ["rank", "band"])
        .withColumn("new_rank", new_rank)
        .drop("band", "band_start")
    )


def _find_deepest_lcp_intervals(entries: DataFrame) -> DataFrame:
    """Return, per ``rank``, the ``depth`` of the deepest enclosing LCP interval that contains an earlier suffix.

    A range-partitioned pass resolves all but the few entries whose interval crosses a partition boundary.
    Those are repartitioned by first symbol, since all suffixes in an interval start with the same symbol.
    """

    def scan_partitions(partitioned_df: DataFrame, closed: bool) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions("rank")
        return sorted_df.mapInArrow(
            partial(_resolve_peaks, closed=closed), from_arrow_schema(SCAN_SCHEMA)
        )

    first_pass = stage(
        scan_partitions(entries.repartitionByRange("rank"), closed=False),
        "lcp-intervals",
    )
    second_pass = scan_partitions(
        first_pass.where(~col("settled")).drop("settled").repartition("symbol_id"),
        closed=True,
    )
    return (
        first_pass.where("settled")
        .union(second_pass)
        .select("rank", col("lcp").alias("depth"))
    )


def _resolve_peaks(
    batches: Iterator[pa.RecordBatch], closed: bool
) -> Iterator[pa.RecordBatch]:
    """Scan sorted entries with a stack (Crochemore and Ilie); ``closed`` means no interval crosses partitions.

    A peak is an entry that starts later than both its neighbours, so one of them is its longest earlier match.
    It is emitted with that match length as ``lcp``, and the neighbours' LCP becomes the smaller of the two LCPs.
    """
    sentinel = (None, None, (), 0)
    stack = [sentinel] if closed else []

    def push(
        rank: int | None, symbol_id: int | None, position: tuple, lcp: int
    ) -> Iterator[tuple]:
        while len(stack) > 1 and stack[-2][2] < stack[-1][2] > position:
            *ids, peak_position, peak_lcp = stack.pop()
            yield *ids, *peak_position, max(peak_lcp, lcp), True
            lcp = min(peak_lcp, lcp)
        stack.append((rank, symbol_id, position, lcp))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(SCAN_SCHEMA)))

    for batch in batches:
        entries = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        yield to_record_batch(
            [
                row
                for entry in entries
                for row in push(*entry[:2], entry[2:-1], entry[-1])
            ]
        )
    unresolved_rows = [(*ids, *position, lcp, False) for *ids, position, lcp in stack]
    yield to_record_batch(list(push(*sentinel)) if closed else unresolved_rows)
