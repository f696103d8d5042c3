"""Connected components of the undirected graph of payments between accounts.

Components are found by randomised contraction. At each level every node merges into its *leader*, the
node with the smallest hash within two hops, until no edges remain. A star collapses in one level and
a path shrinks to about a third per level, so the number of levels grows only logarithmically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from riskledger.operators.skew import (
    KeyedRows,
    KeyDistribution,
    broadcast_if_small,
    is_small,
)
from riskledger.workspace import checkpoint, scratch_tables, stage

EDGE_COLUMNS = ("one", "other")


def find_connected_components(
    payments: DataFrame, accounts: DataFrame, positives: DataFrame
) -> DataFrame:
    """Label each of ``accounts`` with ``component``, the smallest account id in its connected component.

    ``component_size`` is the number of accounts in the component and ``alerted_cnt`` the number of positives.
    """
    with scratch_tables(payments.sparkSession):
        members = checkpoint(
            accounts.select("acct")
            .join(
                find_component_roots(
                    payments.select("payer", "payee")
                ).withColumnRenamed("node", "acct"),
                "acct",
                "left",
            )
            .join(positives.select("acct", lit(True).alias("alerted")), "acct", "left")
            .select("acct", coalesce("root", "acct").alias("root"), "alerted")
        )
    component_stats = members.groupBy("root").agg(
        F.min("acct").alias("component"),
        count("*").alias("component_size"),
        count("alerted").alias("alerted_cnt"),
    )
    return (
        KeyedRows.split(members.drop("alerted"), "root")
        .join(component_stats)
        .rows()
        .drop("root")
    )


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map every ``node`` in a two-column edge list to a ``root`` that uniquely identifies its component."""
    edges = _deduplicate_edges(edge_list.toDF(*EDGE_COLUMNS))
    levels: list[KeyedRows] = []
    while edge_count := edges.count():
        leaders, edges = _contract_graph(edges, edge_count, seed=len(levels))
        levels.append(leaders)

    roots = edges.toDF("node", "root")
    for leaders in reversed(levels):
        joined = leaders.join(roots.withColumnRenamed("node", "leader"), "left").rows()
        roots = joined.select("node", coalesce("root", "leader").alias("root"))
        if leaders.hot is not None:
            # Truncate lineage: both skew join branches read the previous roots, doubling the plan at every level.
            roots = stage(roots, "roots")
    return roots


def _contract_graph(
    edges: DataFrame, edge_count: int, seed: int
) -> tuple[KeyedRows, DataFrame]:
    """Return every ``node`` with its ``leader``, keyed by leader, and the edges between the leaders."""
    # If the nodes are few enough to broadcast, the joins need no shuffle and therefore no skew handling.
    max_nodes = 2 * edge_count
    distribution = (
        KeyDistribution()
        if is_small(max_nodes)
        else KeyDistribution.sample(edges, *EDGE_COLUMNS)
    )

    def relabel_endpoint(
        df: DataFrame, column: str, leader_map: DataFrame
    ) -> DataFrame:
        lookup = broadcast_if_small(
            leader_map.withColumnRenamed("node", column), max_nodes
        )
        return (
            KeyedRows.split(df, column, distribution)
            .join(lookup)
            .rows()
            .drop(column)
            .withColumnRenamed("leader", column)
        )

    def build_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("id")
        )

    def select_leaders(df: DataFrame, sort_key: Column) -> DataFrame:
        return checkpoint(
            df.groupBy(col("one").alias("node")).agg(
                F.min(sort_key)["id"].alias("leader")
            )
        )

    symmetric_edges = edges.selectExpr(
        "stack(2, one, other, other, one) AS (one, other)"
    )
    one_hop_leaders = select_leaders(
        symmetric_edges, least(*map(build_sort_key, EDGE_COLUMNS))
    )
    leaders = select_leaders(
        relabel_endpoint(symmetric_edges, "other", one_hop_leaders),
        build_sort_key("other"),
    )
    contracted = _deduplicate_edges(
        relabel_endpoint(relabel_endpoint(edges, "one", leaders), "other", leaders)
    )
    return (
        KeyedRows.split(
            leaders, "leader", distribution if is_small(max_nodes) else None
        ),
        contracted,
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction, drop self-loops and stage the result."""
    canonical_edges = edges.select(least(*EDGE_COLUMNS), greatest(*EDGE_COLUMNS)).toDF(
        *EDGE_COLUMNS
    )
    return stage(canonical_edges.where("one <> other").distinct(), "edges")
