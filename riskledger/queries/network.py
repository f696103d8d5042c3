"""Queries over the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import network
from riskledger.operators.components import find_connected_components
from riskledger.operators.keys import get_listed_accounts, positive_keys
from riskledger.operators.ledger import build_clipped_ledger, get_ledger_accounts
from riskledger.sources.tables import read_table


def alerted_counterparty_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listed account's exposure to counterparties alerted before its anchor day."""
    transfers, positives = _read_transfers_and_positives(spark, folder)
    listed_accounts = get_listed_accounts(read_table(spark, folder, "predict_list"))
    return network.compute_alert_exposure(
        build_clipped_ledger(transfers), listed_accounts, positives
    )


def hops_from_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's hop count from the nearest upstream alerted account."""
    transfers, positives = _read_transfers_and_positives(spark, folder)
    return network.compute_hops_from_sources(
        network.extract_payment_edges(transfers), positives
    )


def transfer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the payment graph and count the alerted accounts in each."""
    transfers, positives = _read_transfers_and_positives(spark, folder)
    return find_connected_components(
        network.extract_payment_edges(transfers),
        get_ledger_accounts(transfers),
        positives,
    )


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score every account by propagating risk from alerted accounts along payment edges."""
    transfers, positives = _read_transfers_and_positives(spark, folder)
    return network.propagate_risk(
        network.extract_payment_edges(transfers),
        get_ledger_accounts(transfers),
        positives,
    )


def trace_funds_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Find the accounts reachable from pre-alert outgoing payments through time-ordered payment chains."""
    transfers, positives = _read_transfers_and_positives(spark, folder)
    return network.trace_payment_chains(
        network.extract_payment_edges(transfers), positives
    )


def _read_transfers_and_positives(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "transfers"), positive_keys(
        read_table(spark, folder, "alerts")
    )
