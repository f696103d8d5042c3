"""Exact k-nearest-neighbour search over account feature vectors.

Candidates are clustered into *cells* with k-means, and queries and candidates are split into large blocks
of bounded size. Each task processes one query block and one candidate block. For each query it probes the
cell with the nearest centroid, then every other cell that could still contain a closer candidate. A vector
is therefore shuffled once per block of the other side, regardless of how many cells are probed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    stddev_pop,
    when,
    xxhash64,
)

from riskledger.operators.feature_table import FeatureTable
from riskledger.operators.ordering import add_row_numbers
from riskledger.settings import SEED
from riskledger.workspace import checkpoint

CELL_SIZE = 256
MAX_CELLS = 4_096
BLOCK_SIZE = 131_072
# Maximum number of rows from each side that a task compares at once.
ROWS_PER_BATCH = 2_048
# Over-partition so that multiple block pairs rarely hash to the same task.
TASKS_PER_PAIR = 4
# Squared distances are lowered by this fraction of the squared norms, so rounding error never prunes a cell.
ROUNDING_TOLERANCE = 1e-12


def standardise_features(table: FeatureTable, like: FeatureTable) -> DataFrame:
    """Return the id columns and a ``vector`` of the features divided by their standard deviations in ``like``.

    Nulls and features that are constant in ``like`` are set to 0.
    """
    values = [coalesce(column, lit(0.0)) for column in like.columns.values()]
    stddevs = like.frame.agg(
        *(when(F.min(value) < F.max(value), stddev_pop(value)) for value in values)
    ).first()
    scaled = [
        value / stddev if stddev else lit(0.0) for value, stddev in zip(values, stddevs)
    ]
    return table.frame.select(*table.id_columns, array(*scaled).alias("vector"))


def find_nearest_accounts(
    accounts: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_size: int = CELL_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``k`` nearest candidates by ``vector`` for each ``acct`` as ``match_no``, ``other``, ``distance``.

    Self-matches are excluded. The search is exact: a cell is pruned only if its radius or its boundary with
    a closer cell proves that it cannot improve on the current k-th nearest neighbour.
    """
    candidates, queries = (
        checkpoint(df.select("acct", "vector").dropna())
        for df in (candidates, accounts)
    )
    centroids = _fit_centroids(
        candidates, min(math.ceil(candidates.count() / cell_size), MAX_CELLS)
    )
    numbered_candidates = add_row_numbers(
        checkpoint(candidates.withColumn("cell", _assign_nearest_cell(centroids))),
        ["cell", "acct"],
        "seat",
    )

    num_queries = queries.count()
    parallelism = accounts.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(1, math.ceil(numbered_candidates.size / block_size))
    num_query_blocks = math.ceil(
        max(
            1,
            num_queries / block_size,
            min(parallelism / num_candidate_blocks, num_queries / ROWS_PER_BATCH),
        )
    )

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_block_pair(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        paired = df.withColumn("guest_block", query_block).withColumn(
            "host_block", candidate_block
        )
        pair_id = (
            col("guest_block").cast("long") * num_candidate_blocks + col("host_block")
        ).alias("pair")
        num_partitions = TASKS_PER_PAIR * num_query_blocks * num_candidate_blocks
        return (
            paired.select(pair_id, *df.columns)
            .repartition(num_partitions, "pair")
            .groupBy("pair")
        )

    left = group_by_block_pair(
        queries,
        pmod(xxhash64("acct"), lit(num_query_blocks)),
        explode_block_ids(num_candidate_blocks),
    )
    right = group_by_block_pair(
        numbered_candidates.rows,
        explode_block_ids(num_query_blocks),
        expr(
            f"(seat - 1) * {num_candidate_blocks} div {max(numbered_candidates.size, 1)}"
        ),
    )
    search = _make_block_search(centroids, k)
    return _keep_top_matches(
        left.cogroup(right).applyInArrow(
            search, "acct string, other string, distance double"
        ),
        k,
    )


def _keep_top_matches(matches: DataFrame, k: int) -> DataFrame:
    match_no = row_number().over(
        Window.partitionBy("acct").orderBy("distance", "other")
    )
    ranked = matches.select("acct", match_no.alias("match_no"), "other", "distance")
    return ranked.where(col("match_no") <= k)


def _fit_centroids(candidates: DataFrame, num_cells: int) -> np.ndarray:
    if num_cells < 2:
        return np.zeros((1, 1))
    vectors = candidates.select(array_to_vector(col("vector")).alias("features"))
    return np.array(
        KMeans(k=num_cells, maxIter=10, seed=SEED).fit(vectors).clusterCenters()
    )


def _assign_nearest_cell(centroids: np.ndarray) -> Column:
    if len(centroids) == 1:
        return lit(0).cast("long")

    @arrow_udf("long")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest_row_indices(_to_matrix(vectors), centroids))

    return find_nearest_cell("vector")


class _CandidateBlock:
    """A block of candidate vectors grouped by cell. Accounts are identified by integer ``ids``."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        cells: np.ndarray,
        centroids: np.ndarray,
    ) -> None:
        order = np.argsort(cells, kind="stable")
        unique_cells, offsets = np.unique(cells[order], return_index=True)
        self.centres = np.broadcast_to(
            centroids[unique_cells], (len(unique_cells), vectors.shape[1])
        )
        self._ids = np.split(ids[order], offsets[1:])
        self._vectors = np.split(vectors[order], offsets[1:])
        self._radii = np.array(
            [
                np.linalg.norm(cell_vectors - centroid, axis=1).max()
                for cell_vectors, centroid in zip(self._vectors, self.centres)
            ]
        )

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``k`` nearest ids and distances, excluding self-matches and padding ids with -1."""
        neighbour_ids = np.full((len(queries), k), -1)
        distances = np.full((len(queries), k), np.inf)
        nearest_cells, lower_bounds = self._least_distances(queries)
        squared_norms = _squared_norms(queries)
        augmented_queries = np.column_stack([queries, np.ones(len(queries))])

        def update_neighbours(
            rows: np.ndarray, candidate_ids: np.ndarray, candidates: np.ndarray
        ) -> None:
            scores = (
                augmented_queries[rows]
                @ np.column_stack(
                    [
                        -2 * candidates,
                        (1 - ROUNDING_TOLERANCE) * _squared_norms(candidates),
                    ]
                ).T
            )
            positions = np.arange(len(rows))
            # Each iteration tests every query's next-best candidate, until none can enter its top k.
            for _ in range(len(candidates)):
                best = scores.argmin(axis=1)
                thresholds = (
                    distances[rows].max(axis=1) ** 2
                    - (1 - ROUNDING_TOLERANCE) * squared_norms[rows]
                )
                active = np.flatnonzero(
                    scores[positions[: len(rows)], best] <= thresholds
                )
                rows, best = rows[active], best[active]
                exact_distances = np.linalg.norm(
                    queries[rows] - candidates[best], axis=1
                )
                worst = distances[rows].argmax(axis=1)
                is_closer = exact_distances < distances[rows, worst]
                if not is_closer.any():
                    return
                update_mask = is_closer & (candidate_ids[best] != ids[rows])
                neighbour_ids[rows[update_mask], worst[update_mask]] = candidate_ids[
                    best[update_mask]
                ]
                distances[rows[update_mask], worst[update_mask]] = exact_distances[
                    update_mask
                ]
                scores[active, best] = np.inf
                rows = rows[is_closer]
                scores = scores[active[is_closer]]

        def probe_cell(cell: int, query_mask: np.ndarray) -> None:
            if query_mask.any():
                for batch in _batch_slices(len(self._ids[cell])):
                    update_neighbours(
                        np.flatnonzero(query_mask),
                        self._ids[cell][batch],
                        self._vectors[cell][batch],
                    )

        for cell in np.unique(nearest_cells):
            probe_cell(cell, nearest_cells == cell)
        for cell in np.argsort(lower_bounds.mean(axis=1)):
            probe_cell(
                cell,
                (nearest_cells != cell) & (lower_bounds[cell] < distances.max(axis=1)),
            )
        return neighbour_ids, distances

    def _least_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest cell, and a lower bound on candidate distance for each (cell, query).

        A candidate lies within its cell's radius, and on its centroid's side of the bisector with any other centroid.
        """
        squared_distances = _squared_distances(queries, self.centres)
        tolerance = (
            4
            * ROUNDING_TOLERANCE
            * (
                _squared_norms(queries)[:, None]
                + _squared_norms(self.centres)
                + self._radii**2
            )
        )
        nearest_cells = squared_distances.argmin(axis=1)
        radius_bounds = (
            np.sqrt(np.maximum(squared_distances - tolerance, 0)) - self._radii
        )
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[nearest_cells], self.centres) + tolerance
        )
        excess = (
            squared_distances - squared_distances.min(axis=1, keepdims=True) - tolerance
        )
        bisector_bounds = np.divide(
            excess,
            2 * centroid_distances,
            out=np.zeros_like(centroid_distances),
            where=excess > 0,
        )
        return nearest_cells, np.ascontiguousarray(
            np.maximum(radius_bounds, bisector_bounds).T
        )


def _make_block_search(
    centroids: np.ndarray, k: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (queries.num_rows and candidates.num_rows):
            return pa.table(
                {
                    "acct": queries["acct"][:0],
                    "other": candidates["acct"][:0],
                    "distance": np.zeros(0),
                }
            )
        candidates = candidates.sort_by("seat")
        candidate_accts = pc.unique(candidates["acct"])
        query_ids, candidate_ids = (
            pc.index_in(table["acct"], candidate_accts).fill_null(-1).to_numpy()
            for table in (queries, candidates)
        )
        query_vectors, candidate_vectors = (
            _to_matrix(table["vector"].combine_chunks())
            for table in (queries, candidates)
        )
        block = _CandidateBlock(
            candidate_ids, candidate_vectors, candidates["cell"].to_numpy(), centroids
        )

        # Queries with the same nearest cell tend to probe the same other cells, so batch them together.
        order = np.argsort(
            _nearest_row_indices(query_vectors, block.centres), kind="stable"
        )
        batch_results = [
            block.nearest(query_ids[order[batch]], query_vectors[order[batch]], k)
            for batch in _batch_slices(len(order))
        ]
        neighbour_ids, distances = map(np.concatenate, zip(*batch_results))
        is_match = neighbour_ids >= 0
        query_accts = queries["acct"].take(order[np.nonzero(is_match)[0]])
        neighbour_accts = candidate_accts.take(neighbour_ids[is_match])
        return pa.table(
            {
                "acct": query_accts,
                "other": neighbour_accts,
                "distance": distances[is_match],
            }
        )

    return search_block


def _nearest_row_indices(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _squared_distances(queries[batch], vectors).argmin(axis=1)
            for batch in _batch_slices(len(queries))
        ]
    )


def _squared_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.maximum(
        _squared_norms(queries)[:, None]
        + _squared_norms(vectors)
        - 2 * queries @ vectors.T,
        0,
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + ROWS_PER_BATCH)
        for start in range(0, num_rows, ROWS_PER_BATCH)
    ]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
