"""Risk features derived from the payment graph.

Every iterative algorithm truncates its lineage by writing to shared storage after each iteration,
and joins the edges of hub accounts without shuffling them by account.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, monotonically_increasing_id

from riskledger.functions.days import days_between
from riskledger.functions.numeric import total
from riskledger.operators.ledger import payer_and_payee
from riskledger.operators.lookback import filter_latest_window
from riskledger.operators.measures import (
    FLOW_TOTALS,
    get_measures_by_name,
    summarise,
    left_join_fill_zeros,
)
from riskledger.operators.skew import (
    KeyedRows,
    KeyDistribution,
    broadcast_if_small,
    is_small,
    join_lookup,
)
from riskledger.settings import WINDOW_DAYS
from riskledger.workspace import checkpoint, scratch_tables, stage

# Number of BFS iterations after which the results are merged to keep the query plan small.
STEPS_PER_MERGE = 12


def extract_payment_edges(transfers: DataFrame) -> DataFrame:
    """Return ``payer``, ``payee`` and ``txn_day`` of the dated transfers between two different accounts."""
    payer, payee = payer_and_payee()
    edges = transfers.select(
        payer.alias("payer"), payee.alias("payee"), col("txn_date").alias("txn_day")
    )
    return edges.where("txn_day IS NOT NULL AND payer <> payee")


def compute_alert_exposure(
    ledger: KeyedRows,
    accounts: DataFrame,
    positives: DataFrame,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Aggregate each account's recent transactions with counterparties alerted by its last transaction day."""
    window_rows = filter_latest_window(ledger, window_days, accounts)
    group_cols = ["acct", "last_txn_day", "counterparty"]
    pair_totals = checkpoint(
        window_rows.aggregate(
            lambda df: summarise(df, group_cols, get_measures_by_name(FLOW_TOTALS))
        )
    )

    alerted = positives.selectExpr("acct AS counterparty", "event_day AS alert_day")
    exposure = (
        KeyedRows.split(
            pair_totals, "counterparty", KeyDistribution(ledger.spread.hot_keys)
        )
        .join(alerted)
        .rows()
        .where("counterparty <> acct AND alert_day <= last_txn_day")
        .groupBy("acct")
        .agg(
            F.sum("tx_cnt").alias("exposed_cnt"),
            F.count("*").alias("alerted_ctp"),
            F.sum("amt_in_sum").alias("exposed_amt_in"),
            F.sum("amt_out_sum").alias("exposed_amt_out"),
        )
    )
    txn_counts = pair_totals.groupBy("acct").agg(F.sum("tx_cnt").alias("tx_cnt"))
    return left_join_fill_zeros(left_join_fill_zeros(accounts, txn_counts), exposure)


def compute_hops_from_sources(payments: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search (BFS) over the payment graph, with no depth limit.

    Returns each reachable ``acct`` with its ``hops`` from the nearest source and that source,
    ``nearest_alert``. Ties are broken by the smallest source id.

    Edges into visited accounts are pruned once enough of those accounts accumulate, so late
    iterations scan only the small part of the graph that is still unvisited.
    """
    with scratch_tables(payments.sparkSession) as save_result:
        return save_result(_breadth_first_search(payments, sources), "hops")


def _breadth_first_search(payments: DataFrame, sources: DataFrame) -> DataFrame:
    edges = checkpoint(payments.select("payer", "payee").distinct())
    frontier = checkpoint(
        sources.selectExpr("acct", "0 AS hops", "acct AS nearest_alert")
    )
    merged, pending, pending_size = [], [], 0
    for hops in count(1):
        frontier_size = frontier.count()
        pending = [*pending, frontier]
        pending_size = pending_size + frontier_size
        if not frontier_size:
            break
        visited = reduce(DataFrame.unionByName, pending)
        active_edges = join_lookup(
            edges,
            visited.selectExpr("acct AS payee"),
            "payee",
            pending_size,
            "left_anti",
        )
        if len(pending) == STEPS_PER_MERGE or not is_small(pending_size):
            edges = active_edges = stage(active_edges, "links")
            merged.append(frontier if len(pending) == 1 else stage(visited, "reached"))
            pending, pending_size = [], 0
        frontier = checkpoint(
            join_lookup(
                active_edges,
                frontier.selectExpr("acct AS payer", "nearest_alert"),
                "payer",
                frontier_size,
            )
            .groupBy(col("payee").alias("acct"))
            .agg(lit(hops).alias("hops"), F.min("nearest_alert").alias("nearest_alert"))
        )
    return reduce(DataFrame.unionByName, merged + pending)


def trace_payment_chains(
    payments: DataFrame,
    positives: DataFrame,
    max_hops: int = 4,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Trace payment chains that start shortly before an alert and continue on strictly increasing days.

    Returns each account at which a chain ends, with the earliest arrival day, ``first_day``, and the
    shortest chain length, ``min_hops``. Only the earliest arrival per account and hop count is
    propagated, because it allows every onward payment that a later one does.
    """
    edges = KeyedRows.split(checkpoint(payments.distinct()), "payer")

    def expand_frontier(frontier: DataFrame, condition: Column, hops: int) -> DataFrame:
        outgoing = (
            edges.join(frontier.withColumnRenamed("acct", "payer"))
            .rows()
            .where(condition)
        )
        by_payee = outgoing.groupBy(col("payee").alias("acct"))
        return stage(
            by_payee.agg(F.min("txn_day").alias("first_day"), lit(hops).alias("hops")),
            "arrivals",
        )

    before_alert = days_between("txn_day", "event_day").between(1, window_days)
    steps = [expand_frontier(positives.select("acct", "event_day"), before_alert, 1)]
    for hops in range(2, max_hops + 1):
        steps.append(
            expand_frontier(
                steps[-1].drop("hops"), col("txn_day") > col("first_day"), hops
            )
        )
    return (
        reduce(DataFrame.unionByName, steps)
        .groupBy("acct")
        .agg(F.min("first_day").alias("first_day"), F.min("hops").alias("min_hops"))
    )


def propagate_risk(
    payments: DataFrame,
    accounts: DataFrame,
    sources: DataFrame,
    steps: int = 20,
    damping_factor: float = 0.85,
) -> DataFrame:
    """Propagate one unit of ``risk`` from the sources through the payment graph (personalised PageRank).

    In each iteration an account distributes ``damping_factor`` times its risk to its payees, weighted
    by payment count. The remaining risk is redistributed evenly across the sources.
    ``accounts`` must include every payer and payee.
    """
    # Use numeric node ids to avoid shuffling the much longer account ids in the loop.
    flagged = accounts.selectExpr("acct", "false AS is_source").union(
        sources.selectExpr("acct", "true")
    )
    all_accounts = flagged.groupBy("acct").agg(bool_or("is_source").alias("is_source"))
    nodes = checkpoint(all_accounts.withColumn("node", monotonically_increasing_id()))
    node_count, source_count = nodes.selectExpr(
        "count(*)", "count_if(is_source)"
    ).first()
    if not source_count:
        return nodes.select("acct", lit(0.0).alias("risk"))
    source_nodes = stage(nodes.where("is_source").select("node"), "sources")

    def distribute_to_sources(amount: float) -> DataFrame:
        return source_nodes.withColumn("risk", lit(amount / source_count))

    risk = distribute_to_sources(1.0)
    with (
        scratch_tables(payments.sparkSession),
        KeyedRows.split(
            _compute_edge_weights(payments, nodes, node_count), "node"
        ).cached() as edges,
    ):
        for _ in range(steps):
            incoming_risk = checkpoint(
                edges.join(broadcast_if_small(risk, node_count + source_count))
                .rows()
                .groupBy(col("receiver").alias("node"))
                .agg((damping_factor * expr("sum(risk * share)")).alias("risk"))
            )
            risk = incoming_risk.unionByName(
                distribute_to_sources(1.0 - incoming_risk.agg(total("risk")).first()[0])
            )
    return left_join_fill_zeros(
        nodes, risk.groupBy("node").agg(F.sum("risk").alias("risk")), ["node"]
    ).select("acct", "risk")


def _compute_edge_weights(
    payments: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return the ``share`` of each ``node``'s payments that goes to each ``receiver``, keyed by numeric node id."""
    edge_counts = checkpoint(
        payments.groupBy("payer", "payee").agg(F.count("*").alias("payments"))
    )
    payer_totals = edge_counts.groupBy("payer").agg(
        F.sum("payments").alias("all_payments")
    )
    payers = payer_totals.join(nodes.selectExpr("acct AS payer", "node"), "payer")
    payees = nodes.selectExpr("acct AS payee", "node AS receiver")

    with_receiver_ids = checkpoint(
        join_lookup(edge_counts, payees, "payee", node_count).drop("payee")
    )
    indexed_edges = join_lookup(with_receiver_ids, payers, "payer", node_count)
    return stage(
        indexed_edges.selectExpr(
            "node", "receiver", "payments / all_payments AS share"
        ),
        "shares",
    )
