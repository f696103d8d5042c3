"""Lifetime activity metrics per account, updated each micro-batch without rereading earlier transfers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, sqrt, when
from pyspark.sql.streaming import DataStreamWriter

from riskledger.functions.days import day_after
from riskledger.functions.numeric import safe_divide, total
from riskledger.operators.ledger import to_ledger_rows
from riskledger.operators.measures import Measure, summarise, left_join_fill_zeros
from riskledger.sources.batch_table import BatchTable, added
from riskledger.streaming.job import StreamJob
from riskledger.workspace import checkpoint

VOLUME_MEASURES = {
    "last_txn_day": Measure("max(txn_day)"),
    "tx_cnt": Measure("count(*)"),
    "timed_cnt": Measure("count(min5_bin)"),
    "amount_cnt": Measure("double(count(txn_amt))"),
    "amount_mean": Measure("avg(abs(txn_amt))"),
    "amount_scatter": Measure("var_pop(abs(txn_amt)) * count(txn_amt)"),
}

# Merge means and squared deviations pairwise to avoid the precision loss of raw sums of squares.
NEW_SHARE = "new.amount_cnt / greatest(old.amount_cnt + new.amount_cnt, 1)"
MEAN_DELTA = "(new.amount_mean - old.amount_mean)"
ACCOUNT_MERGE_RULES = added(
    "tx_cnt", "timed_cnt", "amount_cnt", "uniq_ctp", "bin_n_log_n"
) | {
    "last_txn_day": "greatest(old.last_txn_day, new.last_txn_day)",
    "amount_mean": f"old.amount_mean + {MEAN_DELTA} * ({NEW_SHARE})",
    "amount_scatter": f"old.amount_scatter + new.amount_scatter + pow({MEAN_DELTA}, 2) * old.amount_cnt * {NEW_SHARE}",
}


class ActivityTracker(StreamJob):
    """Incrementally update the measures used to rank hard negatives, using unclipped amounts.

    A state table of row counts per account and counterparty or time bin identifies new counterparties
    and the change in each bin's entropy term. Only those deltas are merged into the account table.
    Both tables are scanned once per batch, but only rows matching the batch's keys are shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = BatchTable(
            spark, f"{folder}/counts", key=["acct", "facet", "value"]
        )
        self._accounts = BatchTable(spark, f"{folder}/accounts", key=["acct"])

    def result(self) -> DataFrame:
        """Return each account's next anchor day and activity metrics."""
        timed_count = col("timed_cnt")
        return self._accounts.read().select(
            "acct",
            day_after(col("last_txn_day")).alias("event_day"),
            "tx_cnt",
            "uniq_ctp",
            greatest(
                safe_divide(_n_log_n(timed_count) - col("bin_n_log_n"), timed_count),
                lit(0.0),
            ).alias("bin5_entropy"),
            sqrt(safe_divide(col("amount_scatter"), col("amount_cnt"))).alias(
                "amt_abs_std"
            ),
        )

    def _writer(self, transfers: DataFrame) -> DataStreamWriter:
        ledger = to_ledger_rows(transfers).select(
            "acct", "counterparty", "txn_day", "txn_amt", "min5_bin"
        )
        return ledger.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = checkpoint(batch_df)
        counts = (
            ledger.withColumn("min5_bin", col("min5_bin").cast("string"))
            .unpivot("acct", ["counterparty", "min5_bin"], "facet", "value")
            .where("value IS NOT NULL")
            .groupBy("acct", "facet", "value")
            .agg(F.count("*").alias("n"), lit(0).cast("long").alias("n_before"))
        )
        self._counts.merge(batch_id, counts, added("n") | {"n_before": "old.n"})

        is_time_bin = col("facet") == "min5_bin"
        deltas = (
            self._counts.rows_of(batch_id)
            .groupBy("acct")
            .agg(
                count_if(~is_time_bin & (col("n_before") == 0)).alias("uniq_ctp"),
                total(
                    when(is_time_bin, _n_log_n(col("n")) - _n_log_n(col("n_before")))
                ).alias("bin_n_log_n"),
            )
        )
        self._accounts.merge(
            batch_id,
            left_join_fill_zeros(summarise(ledger, ["acct"], VOLUME_MEASURES), deltas),
            ACCOUNT_MERGE_RULES,
        )


def _n_log_n(count: Column) -> Column:
    return count * log(greatest(count, lit(1)))
