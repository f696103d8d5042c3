"""Queries that clean, parse and validate transfer and alert records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskledger.functions.text import clean_id
from riskledger.operators import day_numbers, ledger, quality
from riskledger.sources.tables import read_table
from riskledger.workspace import new_folder


def clean_transfer_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each transfer's account ids and encode its categorical fields as flags and buckets."""
    return ledger.with_clean_codes(read_table(spark, folder, "transfers")).select(
        "from_acct",
        "to_acct",
        "txn_day",
        "is_self_txn_num",
        "is_our_bank_from",
        "is_our_bank_to",
        "currency_bucket",
        "channel_type",
    )


def transfer_time_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each transfer's time and derive its five-minute bin and its night and peak flags."""
    transfers = ledger.with_time_fields(read_table(spark, folder, "transfers"))
    return transfers.select("from_acct", "txn_date", "txn_time", *ledger.TIME_FIELDS)


def clip_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Clip amounts to the fitted cap so that outliers can't dominate a feature."""
    transfers = read_table(spark, folder, "transfers")
    cap = ledger.fit_amount_cap(transfers)
    clipped = ledger.with_clipped_amounts(transfers, cap)
    return clipped.select(
        "from_acct",
        "to_acct",
        "txn_date",
        "txn_amt",
        lit(cap).cast("double").alias("cap"),
    )


def dated_transfer_days(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a string-typed source's dates into day numbers and its amounts into numeric values."""
    transfers = read_table(spark, folder, "dated_transfers")
    dates = day_numbers.transfer_dates(transfers)
    return transfers.select(
        "from_acct",
        "to_acct",
        lit(dates.name).alias("date_column"),
        dates.date().alias("calendar_date"),
        dates.day(dates.first_date).alias("txn_day"),
        day_numbers.amount(transfers).alias("txn_amt"),
    )


def dated_alert_days(spark: SparkSession, folder: str) -> DataFrame:
    """Convert alert dates to day numbers with the same origin as the transfers."""
    alerts = read_table(spark, folder, "dated_alerts")
    transfer_dates, alert_dates = day_numbers.matching_dates(
        read_table(spark, folder, "dated_transfers"), alerts
    )
    return alerts.select(
        "line_no",
        clean_id(col("acct")).alias("acct"),
        lit(alert_dates.name).alias("date_column"),
        alert_dates.date().alias("calendar_date"),
        alert_dates.day(transfer_dates.first_date).alias("event_day"),
    )


def two_sided_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each normalised, clipped transfer into a payer row and a payee row."""
    transfers = read_table(spark, folder, "transfers")
    return ledger.to_ledger_rows(transfers, ledger.fit_amount_cap(transfers)).drop(
        "load_day"
    )


def validate_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures per data quality check, and write accepted and quarantined rows to separate tables."""
    transfers = read_table(spark, folder, "transfers")
    quality.quarantine_rejected(transfers, new_folder(spark, "validated"))
    return quality.count_transfer_defects(transfers)


def repeated_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transfers, since features are computed without deduplication."""
    return quality.find_duplicate_transfers(read_table(spark, folder, "transfers"))


def validate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts that are invalid, conflict with the account's anchor day or have an empty lookback window."""
    account_ledger = ledger.build_account_ledger(read_table(spark, folder, "transfers"))
    return quality.count_alert_defects(
        read_table(spark, folder, "alerts"), account_ledger
    )


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative distribution of transfer delivery delays in days, to decide when to score."""
    return quality.compute_delivery_delays(read_table(spark, folder, "transfers"))
