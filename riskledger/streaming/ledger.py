"""Streaming jobs for ledger ingestion and burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from riskledger.operators.ledger import build_account_ledger, to_ledger_rows
from riskledger.operators.measures import FLOW_TOTALS, get_measures_by_name, summarise
from riskledger.sources.batch_table import BatchTable, summed
from riskledger.streaming.job import StreamJob

INTERVAL_KEY = ("acct", "txn_day", "min5_bin")


class LedgerIngest(StreamJob):
    """Append the payer and payee rows of incoming transfers to a Parquet table, exactly once.

    Amounts aren't clipped, because fitting a cap requires the full dataset, which a stream doesn't have.
    """

    def result(self) -> DataFrame:
        """Read the ledger. The file sink's metadata log excludes files from uncommitted batches."""
        return self.spark.read.parquet(f"{self.folder}/ledger")

    def _writer(self, transfers: DataFrame) -> DataStreamWriter:
        return (
            to_ledger_rows(transfers)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/ledger")
        )


class BurstDetector(StreamJob):
    """Detect five-minute intervals in which an account has at least ``min_transfers`` rows.

    Every interval is stored, since a late-arriving transfer can push it to the burst threshold. Each
    batch appends only its partial aggregates, which the table merges by interval.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_transfers: int = 3
    ) -> None:
        super().__init__(spark, folder)
        self._min_transfers = min_transfers
        self._intervals = BatchTable(
            spark, f"{folder}/intervals", INTERVAL_KEY, "txn_day", summed(*FLOW_TOTALS)
        )

    def result(self) -> DataFrame:
        """Return the transaction count and amount totals of each burst."""
        return self._intervals.read(col("tx_cnt") >= self._min_transfers)

    def _writer(self, transfers: DataFrame) -> DataStreamWriter:
        return transfers.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        binned_ledger = build_account_ledger(batch_df).transform(
            lambda df: df.dropna(subset="min5_bin")
        )
        interval_totals = binned_ledger.aggregate(
            lambda df: summarise(df, INTERVAL_KEY, get_measures_by_name(FLOW_TOTALS))
        )
        self._intervals.write(batch_id, interval_totals)
