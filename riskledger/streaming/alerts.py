"""Streaming jobs that process incoming alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from riskledger.functions.days import days_between
from riskledger.operators.keys import get_first_alerts, filter_valid_alerts
from riskledger.operators.ledger import to_ledger_rows
from riskledger.operators.measures import (
    FLOW_TOTALS,
    get_measures_by_name,
    summarise,
    left_join_fill_zeros,
)
from riskledger.operators.skew import KeyedRows
from riskledger.settings import WINDOW_DAYS
from riskledger.sources.batch_table import BatchTable, summed
from riskledger.streaming.job import StreamJob
from riskledger.workspace import checkpoint

ALERT_COLUMNS = ("line_no", "acct", "event_day")


class PositiveKeyTracker(StreamJob):
    """Track each account's first alert in source order, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._positives = BatchTable(spark, f"{folder}/positives", key=["acct"])

    def result(self) -> DataFrame:
        """Return each account's anchor day, first alert line number and alert count."""
        return self._positives.read()

    def _writer(self, alerts: DataFrame) -> DataStreamWriter:
        return (
            get_first_alerts(alerts)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize every batch, even a replayed one, or Spark won't advance the aggregation state.
        self._positives.write(batch_id, checkpoint(batch_df))


class AlertLookback(StreamJob):
    """Aggregate the ``window_days`` days before each alert from the transfer and alert streams.

    Transfers are pre-aggregated by account and day, so a high-volume account costs no more than any
    other. Each batch computes totals for new alerts and for stored alerts whose windows it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = WINDOW_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self._window_days = window_days
        self._days = BatchTable(
            spark,
            f"{folder}/days",
            ["acct", "txn_day"],
            "txn_day",
            summed(*FLOW_TOTALS),
        )
        self._alerts = BatchTable(spark, f"{folder}/alerts", key=["line_no"])

    def result(self) -> DataFrame:
        """Return each valid alert with the row count and unclipped sums of its window."""
        return self._alerts.read()

    def _writer(self, transfers: DataFrame, alerts: DataFrame) -> DataStreamWriter:
        ledger = to_ledger_rows(transfers).select(
            "acct", "txn_day", "amt_in", "amt_out"
        )
        events = ledger.unionByName(
            filter_valid_alerts(alerts), allowMissingColumns=True
        )
        return events.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Transfers aggregate to one row per account and day; alerts are preserved because line_no is unique.
        events = checkpoint(
            summarise(
                batch_df, [*ALERT_COLUMNS, "txn_day"], get_measures_by_name(FLOW_TOTALS)
            )
        )
        daily_totals = events.where("txn_day IS NOT NULL").select(
            "acct", "txn_day", *FLOW_TOTALS
        )
        self._days.write(batch_id, daily_totals)

        alerts = events.where("event_day IS NOT NULL").select(*ALERT_COLUMNS)
        if self._alerts.batches():
            alerts = alerts.unionByName(
                self._stored_alerts_touched_by(self._days.rows_of(batch_id))
            )
        self._alerts.write(batch_id, self._with_window_totals(checkpoint(alerts)))

    def _stored_alerts_touched_by(self, daily_totals: DataFrame) -> DataFrame:
        first_day, last_day = daily_totals.selectExpr(
            "bigint(min(txn_day))", "bigint(max(txn_day))"
        ).first()
        may_overlap = col("event_day").between(
            lit(first_day), lit(last_day).cast("long") + self._window_days
        )
        return (
            self._alerts.read(daily_totals.select("acct").distinct())
            .where(may_overlap)
            .select(*ALERT_COLUMNS)
        )

    def _with_window_totals(self, alerts: DataFrame) -> DataFrame:
        """Add window totals to the alerts, aggregating each distinct window only once."""
        join_keys = ["acct", "event_day"]
        windows = alerts.select(*join_keys).distinct()
        min_anchor_day = alerts.agg(F.min("event_day")).first()[0] or 0
        daily_totals = self._days.read(alerts.select("acct").distinct())
        window_totals = (
            daily_totals.where(col("txn_day") >= min_anchor_day - self._window_days)
            .join(windows, "acct")
            .where(days_between("txn_day", "event_day").between(1, self._window_days))
            .groupBy(*join_keys)
            .agg(*[F.sum(name).alias(name) for name in FLOW_TOTALS])
        )
        joined = KeyedRows.split(alerts, "acct").join(
            left_join_fill_zeros(windows, window_totals, join_keys),
            also_on=["event_day"],
        )
        return joined.rows().select(*ALERT_COLUMNS, *FLOW_TOTALS)
