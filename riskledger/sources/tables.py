"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators.feature_table import FeatureTable

TRANSFER_SCHEMA = (
    "from_acct string, from_acct_type string, to_acct string, to_acct_type string, is_self_txn string, "
    "txn_amt double, txn_date int, txn_time string, currency_type string, channel_type string, load_day int"
)
ALERT_SCHEMA = "line_no bigint, acct string, event_date int"

# Columns read from the raw CSV files.
TRANSFER_FIELDS = (
    "from_acct",
    "to_acct",
    "txn_date",
    "txn_date_raw",
    "txn_time",
    "txn_amt",
    "is_self_txn",
    "from_acct_type",
    "to_acct_type",
    "currency_type",
    "channel_type",
)
ALERT_FIELDS = ("acct", "event_date_raw", "event_date")
PREDICT_FIELDS = ("acct",)


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a Parquet file or directory."""
    return spark.read.parquet(table_path(folder, name))


def read_transfer_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet transfers with integer day numbers; ``load_day`` may be a data or partition column."""
    return spark.read.schema(TRANSFER_SCHEMA).parquet(path)


def read_feature_table(spark: SparkSession, folder: str, name: str) -> FeatureTable:
    """Read a table, treating everything except the account and label columns as features."""
    return FeatureTable.from_frame(read_table(spark, folder, name))
