"""Connect 64-bit fingerprints within a given Hamming distance using an inverted index of their bytes.

Fingerprints within ``d`` bits share at least ``8 - d`` bytes at the same positions. The index has a posting
list of fingerprints for each (position, byte). Only pairs that share the guaranteed minimum number of
posting lists become candidates and have their exact distance checked.

The index is partitioned into *buckets* (the ``cell`` column) by the first positions at which a pair matches.
Each bucket counts matches at later positions locally, so pairs are never shuffled, and it emits at most one
edge per member.

A large cluster of near-duplicates skews a few buckets. These are split into blocks, which are first searched
independently. That connects most of the cluster, and only the remaining members are then compared with the
other blocks. The cost of a dense cluster is therefore linear in its size, with no loss of connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from riskledger.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    slice_by_budget,
    sum_segments,
)
from riskledger.operators.components import find_component_roots
from riskledger.operators.skew import join_lookup, get_shuffle_partitions
from riskledger.workspace import stage

FINGERPRINT_BYTES = 8
# A bucket larger than two blocks is considered skewed and is split across tasks.
BLOCK_SIZE = 1024
# Buckets are assigned to tasks in batches of about this many members.
BUCKET_BATCH_SIZE = 20_000
PAIR_COUNT_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialised and have distinct values in the ``fingerprint`` column.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}, so that close fingerprints share a byte"
        )
    min_shared = FINGERPRINT_BYTES - max_distance
    row_count = fingerprints.count()
    # Use longer bucket keys for larger inputs. This changes which bucket finds a pair but doesn't affect recall.
    key_bytes = next(
        (size for size in range(1, min_shared) if row_count <= block_size * 256**size),
        min_shared - 1,
    )
    masks = [
        _build_byte_mask(positions)
        for positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]

    members = fingerprints.withColumn("mask", explode(lit(masks).cast("array<long>")))
    members = members.withColumn(
        "cell", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    )
    bucket_sizes = members.groupBy("cell").agg(count("*").alias("size"))
    skewed_buckets = stage(
        bucket_sizes.where(col("size") > 2 * block_size), "crowded-cells"
    )
    search = partial(
        _search_buckets, min_shared=min_shared - key_bytes, max_distance=max_distance
    )
    if not (skewed_count := skewed_buckets.count()):
        return search(members, row_count * len(masks))

    members = join_lookup(members, skewed_buckets, "cell", skewed_count, "left")
    salted_df = members.withColumn(
        "cell", xxhash64("cell", _assign_block(ceil(col("size") / block_size)))
    )
    intra_block_edges = stage(
        search(salted_df, row_count * len(masks)), "links-within-blocks"
    )
    roots = find_component_roots(intra_block_edges).withColumnRenamed(
        "node", "fingerprint"
    )
    skewed_df = members.where(col("size").isNotNull()).join(
        roots, "fingerprint", "left"
    )
    skewed_df = stage(
        skewed_df.withColumn("root", coalesce("root", "fingerprint")), "crowded-members"
    )
    return intra_block_edges.union(
        search(*build_candidate_block_pairs(skewed_df, block_size))
    )


def build_candidate_block_pairs(
    skewed_df: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Build a bucket for each block pair that may be missing an edge, and return the rows and their count.

    ``skewed_df`` is a materialised DataFrame of bucket members, each with its current component ``root``. Members
    of a bucket's largest (main) component go into separate blocks, which are never paired with each other.
    """
    components = skewed_df.groupBy("cell", "root").agg(count("*").alias("members"))
    largest = F.max(struct("members", "root"))
    buckets = components.groupBy("cell").agg(
        largest["root"].alias("main_root"),
        largest["members"].alias("settled"),
        (F.sum("members") - largest["members"]).alias("loose"),
    )
    buckets = stage(buckets.where("loose > 0"), "open-cells")
    residual_blocks, main_blocks = (
        ceil(col(name) / block_size) for name in ("loose", "settled")
    )
    total_blocks = residual_blocks + main_blocks
    replicated_rows = col("settled") * residual_blocks + col("loose") * (
        total_blocks - 1
    )
    bucket_count, row_count = buckets.agg(
        count("*"), zeroifnull(F.sum(replicated_rows))
    ).first()

    in_main = col("root") == col("main_root")
    block_id = when(in_main, residual_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(residual_blocks)
    )
    partner_ids = array_remove(
        sequence(lit(0), when(in_main, residual_blocks).otherwise(total_blocks) - 1),
        block_id,
    )
    paired_df = join_lookup(skewed_df, buckets, "cell", bucket_count).withColumn(
        "partner", explode(partner_ids)
    )
    return (
        paired_df.withColumn(
            "cell",
            xxhash64("cell", least(block_id, "partner"), greatest(block_id, "partner")),
        ),
        row_count,
    )


def _build_byte_mask(positions: tuple[int, ...]) -> int:
    return sum(0xFF << 8 * position for position in positions)


def _assign_block(block_count: Column) -> Column:
    """Hash members into blocks, varying the assignment by bucket so that buckets find complementary edges."""
    return pmod(xxhash64("cell", "fingerprint"), block_count)


def _search_buckets(
    members: DataFrame, row_count: int, min_shared: int, max_distance: int
) -> DataFrame:
    """Find and verify candidate pairs in each bucket, and return a spanning forest per batch of buckets."""

    def build_spanning_forest(batch: pa.Table) -> pa.Table:
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_candidate_pairs(batch, min_shared):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_roots(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        is_child = nodes != nodes[roots]
        return pa.table({"one": nodes[is_child], "other": nodes[roots[is_child]]})

    num_partitions = get_shuffle_partitions(members.sparkSession)
    num_batches = max(4 * num_partitions, row_count // BUCKET_BATCH_SIZE)
    batched_df = members.select(
        "fingerprint", "mask", "cell", pmod("cell", lit(num_batches)).alias("bundle")
    )
    # Rows are small but CPU-intensive, so set the partition count to stop AQE from coalescing by size.
    repartitioned_df = batched_df.repartition(
        min(num_partitions, row_count // BLOCK_SIZE + 1), "bundle"
    )
    return repartitioned_df.groupBy("bundle").applyInArrow(
        build_spanning_forest, "one long, other long"
    )


def _iter_candidate_pairs(
    members: pa.Table, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs in the same bucket that share at least ``min_shared`` bytes after their masked positions."""
    row_count = members.num_rows
    bucket_ids = np.unique(members["cell"].to_numpy(), return_inverse=True)[1]
    byte_values = (
        members["fingerprint"]
        .to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(row_count, FINGERPRINT_BYTES)
    )
    is_after_mask = (
        members["mask"].to_numpy()[:, None] >> 8 * np.arange(FINGERPRINT_BYTES) == 0
    )
    row, position = np.nonzero(is_after_mask)
    terms = (bucket_ids[row] * FINGERPRINT_BYTES + position) * 256 + byte_values[
        row, position
    ]

    order = np.argsort(terms, kind="stable")
    postings = row[order]
    match_starts = np.argsort(order) + 1
    match_counts = np.searchsorted(terms[order], terms, side="right") - match_starts

    term_offsets = sizes_to_offsets(is_after_mask.sum(axis=1))
    for row_slice in slice_by_budget(
        sum_segments(match_counts, term_offsets).astype(np.int64), PAIR_COUNT_BATCH_SIZE
    ):
        probes = slice(term_offsets[row_slice.start], term_offsets[row_slice.stop])
        matches = postings[expand_ranges(match_starts[probes], match_counts[probes])]
        pairs, counts = np.unique(
            np.repeat(row[probes], match_counts[probes]) * row_count + matches,
            return_counts=True,
        )
        yield np.divmod(pairs[counts >= min_shared], row_count)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets connected by the given edges in a fully path-compressed union-find forest."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
