"""Tests for graph metrics against single-machine reference implementations."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from riskledger.operators import network as operators
from riskledger.operators.components import find_connected_components
from riskledger.queries import accounts_sql, network, transfers_sql
from riskledger.small_tables import create_small_dataframe
from riskledger.workspace import ensure_shared_folder
from tests.comparison import rows, run_sql


class Graph:
    """In-memory payment graph and positive accounts, loaded from a table directory."""

    def __init__(self, tables_dir):
        self.folder = tables_dir
        ledger = run_sql(transfers_sql.TWO_SIDED_LEDGER, tables_dir).to_pylist()
        self.accounts = {row["acct"] for row in ledger}
        self.positives = set(
            run_sql(accounts_sql.POSITIVE_KEYS, tables_dir)["acct"].to_pylist()
        )
        self.payees = defaultdict(Counter)
        self.neighbours = defaultdict(set)
        for row in ledger:
            if row["counterparty"] not in (None, row["acct"]):
                self.neighbours[row["acct"]].add(row["counterparty"])
                if row["role"] == "payer":
                    self.payees[row["acct"]][row["counterparty"]] += 1


def compute_shortest_path_lengths(source, adjacency):
    distances, queue = {source: 0}, [source]
    for account in queue:
        for neighbour in adjacency[account]:
            if neighbour not in distances:
                distances[neighbour] = distances[account] + 1
                queue.append(neighbour)
    return distances


@pytest.fixture(params=["small_tables", "awkward_tables"])
def graph(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("as_at_scale")
    return Graph(request.getfixturevalue(request.param))


def test_hops_from_alerts(spark, graph):
    routes = defaultdict(list)
    for source in graph.positives:
        for account, hops in compute_shortest_path_lengths(
            source, graph.payees
        ).items():
            routes[account].append((hops, source))
    assert rows(network.hops_from_alerts(spark, graph.folder)) == sorted(
        (acct, *min(routes[acct])) for acct in routes
    )


def test_transfer_components(spark, graph):
    components = {
        account: set(compute_shortest_path_lengths(account, graph.neighbours))
        for account in graph.accounts
    }
    expected = [
        (acct, min(nodes), len(nodes), len(nodes & graph.positives))
        for acct, nodes in components.items()
    ]
    assert rows(network.transfer_components(spark, graph.folder)) == sorted(expected)


def test_risk_propagation(spark, graph):
    risk = {account: 1 / len(graph.positives) for account in graph.positives}
    for _ in range(20):
        next_risk = dict.fromkeys(graph.accounts | graph.positives, 0.0)
        for account, score in risk.items():
            payees = graph.payees[account]
            for payee, payment_count in payees.items():
                next_risk[payee] += 0.85 * score * payment_count / payees.total()
            for positive in graph.positives:
                next_risk[positive] += (
                    (0.15 if payees else 1) * score / len(graph.positives)
                )
        risk = next_risk
    result = rows(network.risk_propagation(spark, graph.folder))
    assert len(result) == len(risk)
    assert dict(result) == pytest.approx(risk, abs=1e-12)


def test_long_chain_forms_single_component(spark):
    edges = spark.range(2_000).selectExpr(
        "format_string('%04d', id) AS payer", "format_string('%04d', id + 1) AS payee"
    )
    accounts = spark.range(2_001).selectExpr("format_string('%04d', id) AS acct")
    components = find_connected_components(
        edges, accounts, accounts.where("acct = '1234'")
    )
    assert rows(components.drop("acct").distinct()) == [("0000", 2_001, 1)]


def test_empty_sources_yield_no_hops_and_zero_risk(spark):
    edges = create_small_dataframe(
        spark, [("a", "b", 1)], "payer string, payee string, txn_day int"
    )
    accounts = create_small_dataframe(spark, zip("ab"), "acct string")
    empty_sources = create_small_dataframe(spark, [], "acct string")
    assert rows(operators.compute_hops_from_sources(edges, empty_sources)) == []
    assert rows(operators.propagate_risk(edges, accounts, empty_sources)) == [
        ("a", 0),
        ("b", 0),
    ]


def test_iterative_algorithms_delete_intermediate_edge_tables(spark):
    edges = create_small_dataframe(
        spark, [("a", "b"), ("b", "a")], "payer string, payee string"
    )
    accounts = create_small_dataframe(spark, zip("ab"), "acct string")
    shared_dir = Path(ensure_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    components = find_connected_components(edges, accounts, accounts)
    risk = operators.propagate_risk(edges, accounts, accounts, steps=2)
    assert not [
        path
        for path in set(shared_dir.iterdir()) - existing_paths
        if path.name.startswith(("edges-", "shares-"))
    ]
    assert rows(components) == [("a", "a", 2, 2), ("b", "a", 2, 2)]
    assert dict(rows(risk)) == pytest.approx({"a": 0.5, "b": 0.5})
