"""Data quality checks for the transfer and alert feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from riskledger.concurrency import run_concurrently
from riskledger.functions.days import days_between
from riskledger.functions.numeric import total
from riskledger.functions.text import clean_id
from riskledger.operators.ledger import (
    payer_and_payee,
    with_clean_codes,
    with_clipped_amounts,
    with_time_fields,
)
from riskledger.operators.skew import KeyedRows
from riskledger.settings import WINDOW_DAYS
from riskledger.workspace import checkpoint

# Failure condition of each check, evaluated on normalised transfers. A row may fail several checks.
TRANSFER_CHECKS = {
    "no_payer": "from_acct IS NULL",
    "no_payee": "to_acct IS NULL",
    "no_day": "txn_day IS NULL",
    "no_time": "txn_time IS NULL",
    "bad_time": "txn_time IS NOT NULL AND min_of_day IS NULL",
    "time_out_of_range": "min_of_day >= 24 * 60",
    "no_amount": "txn_amt IS NULL",
    "negative_amount": "txn_amt < 0",
    "late": "load_day > txn_day",
    "rejected": "reason IS NOT NULL",
}


def rejection_reason() -> Column:
    """Return the reason a transfer produces no ledger rows, or null if it produces any."""
    return when(col("txn_date").isNull(), "no_day").when(
        coalesce(*payer_and_payee()).isNull(), "no_account"
    )


def count_transfer_defects(transfers: DataFrame) -> DataFrame:
    """Return ``failed_rows`` and ``total_rows`` for every ``check_name``, computed in a single scan."""
    with_reason = transfers.withColumn("reason", rejection_reason())
    normalised = with_clipped_amounts(
        with_time_fields(with_clean_codes(with_reason)), cap=None
    )
    failure_counts = {
        name: count_if(expr(condition)) for name, condition in TRANSFER_CHECKS.items()
    }
    return _build_check_report(normalised, failure_counts, F.count("*"))


def count_alert_defects(
    alerts: DataFrame, ledger: KeyedRows, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count the alerts that are dropped or would produce a misleading training example.

    An account is anchored at its first valid alert in source order. An alert that is
    ``earlier_than_anchor`` means the account's lookback window includes days on which it was already
    reported. The last three checks find alerts whose window is guaranteed to be empty.
    """
    acct = col("acct")
    day = col("event_date")
    anchor = col("anchor")
    copies = col("copies")
    by_day = alerts.groupBy(clean_id(acct).alias("acct"), day)
    daily_alerts = checkpoint(
        by_day.agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    alerted = ledger.restrict(daily_alerts.select("acct").distinct()).rows()
    date_ranges = alerted.groupBy("acct").agg(
        F.min("txn_day").alias("first_day"), F.max("txn_day").alias("last_day")
    )

    is_valid = acct.isNotNull() & day.isNotNull()
    first_valid_day = min_by(day, when(is_valid, col("line_no"))).over(
        Window.partitionBy("acct")
    )
    failures = {
        "no_account": when(acct.isNull(), copies),
        "no_day": when(day.isNull(), copies),
        "repeated": when(is_valid, copies - (day == anchor).cast("int")),
        "earlier_than_anchor": when(day < anchor, copies),
        "no_transfers": when(is_valid & col("first_day").isNull(), copies),
        "before_first_transfer": when(day <= col("first_day"), copies),
        "long_after_last_transfer": when(
            days_between("last_day", "event_date") > window_days, copies
        ),
    }
    enriched = daily_alerts.withColumn("anchor", first_valid_day).join(
        date_ranges, "acct", "left"
    )
    return _build_check_report(
        enriched,
        {name: total(failed) for name, failed in failures.items()},
        total(copies),
    )


def compute_delivery_delays(transfers: DataFrame) -> DataFrame:
    """Count the dated transfers by delivery delay, ``delay_days``, with the cumulative share delivered.

    The unpartitioned windows process only one row per distinct delay.
    """
    delay = days_between("txn_date", "load_day").alias("delay_days")
    counts = (
        transfers.where("txn_date IS NOT NULL")
        .groupBy(delay)
        .agg(F.count("*").alias("transfers"))
    )
    cumulative = Window.orderBy("delay_days")
    overall = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumn(
        "delivered_share",
        F.sum("transfers").over(cumulative) / F.sum("transfers").over(overall),
    )


def quarantine_rejected(transfers: DataFrame, output_dir: str) -> None:
    """Write valid rows unchanged to ``accepted``, and rejected rows with their ``reason`` to ``quarantine``.

    Both tables are created under ``output_dir`` and must not exist yet.
    """
    with_reason = transfers.withColumn("reason", rejection_reason())
    run_concurrently(
        transfers.sparkSession,
        [
            lambda: with_reason.where("reason IS NULL")
            .drop("reason")
            .write.parquet(f"{output_dir}/accepted"),
            lambda: with_reason.where("reason IS NOT NULL").write.parquet(
                f"{output_dir}/quarantine"
            ),
        ],
    )


def find_duplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Return the transfers that are duplicated within a delivery or across deliveries."""
    content_cols = [name for name in transfers.columns if name != "load_day"]
    agg_exprs = [
        F.count("*").alias("copies"),
        F.min("load_day").alias("first_load_day"),
        F.max("load_day").alias("last_load_day"),
    ]
    # Most transfers are unique, so only heavily duplicated ones are pre-aggregated before the shuffle.
    by_hash = KeyedRows.split(
        transfers.withColumn("_digest", F.hash(*content_cols)), "_digest"
    )
    groups = by_hash.aggregate(
        lambda df: df.groupBy("_digest", *content_cols).agg(*agg_exprs)
    ).drop("_digest")
    return groups.where("copies > 1")


def _build_check_report(
    df: DataFrame, failures: Mapping[str, Column], row_count: Column
) -> DataFrame:
    """Compute one aggregate per check in a single pass, and return one row per check."""
    checks = [
        struct(lit(name).alias("check_name"), count.alias("failed_rows"))
        for name, count in failures.items()
    ]
    summary = df.agg(array(*checks).alias("checks"), row_count.alias("total_rows"))
    return summary.select(inline("checks"), "total_rows")
