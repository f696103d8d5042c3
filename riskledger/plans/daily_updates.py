"""Persisted tables that are updated incrementally, one end-of-day batch at a time.

A batch contains all transfers with the same ``load_day``. Updates are idempotent and atomic:
reapplying a batch is a no-op, and an interrupted run leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from riskledger.functions.days import day_after
from riskledger.operators.feature_table import FeatureTable
from riskledger.operators.features import compute_latest_features
from riskledger.operators.keys import get_listed_accounts
from riskledger.operators.ledger import to_ledger_rows
from riskledger.operators.lookback import prefilter_history
from riskledger.operators.measures import Measure, get_measures_by_name, summarise
from riskledger.operators.skew import KeyedRows, prefilter_by_keys
from riskledger.plans.feature_job import build_inference_set
from riskledger.settings import FeatureSettings
from riskledger.sources.batch_table import BatchTable, summed
from riskledger.sources.feature_files import FeatureMetadata
from riskledger.workspace import checkpoint

DAILY_TOTALS = ("tx_cnt", "in_cnt", "out_cnt", "amt_in_sum", "amt_out_sum")


def get_latest_load_days(transfers: DataFrame, count: int) -> list[int]:
    """Return the latest ``count`` distinct load days in ascending order."""
    latest_rows = (
        transfers.select("load_day").distinct().orderBy(desc("load_day")).take(count)
    )
    return sorted(load_day for (load_day,) in latest_rows)


class DailyTotals:
    """Counts and unclipped sums per account and day; late-arriving transfers count towards their transaction day.

    Each batch appends only its own partial aggregates, which are merged on read and during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        merge_aggs = summed(*DAILY_TOTALS) | {"last_load_day": "max"}
        self._table = BatchTable(
            spark,
            folder,
            key=["acct", "txn_day"],
            day_column="txn_day",
            fold=merge_aggs,
        )

    def initialise(self, transfers: DataFrame, through_load_day: int) -> None:
        """Create the table from all batches up to ``through_load_day`` if it does not exist."""
        if not self._table.batches():
            self._table.write(
                through_load_day,
                self._totals(transfers.where(col("load_day") <= through_load_day)),
            )

    def merge(self, transfers: DataFrame, load_day: int) -> None:
        """Merge the batch for ``load_day`` without reading earlier transfers or stored totals."""
        if not _is_applied(self._table, load_day):
            self._table.write(
                load_day, self._totals(transfers.where(col("load_day") == load_day))
            )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    @staticmethod
    def _totals(transfers: DataFrame) -> DataFrame:
        measures = get_measures_by_name(DAILY_TOTALS) | {
            "last_load_day": Measure("max(load_day)")
        }
        return summarise(to_ledger_rows(transfers), ["acct", "txn_day"], measures)


class StoredInferenceFeatures:
    """Unscaled features for the listed accounts, computed with a frozen amount cap and category vocabulary.

    ``refreshed_on`` is the load day of the last batch to update an account, or null if it was never refreshed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._table = BatchTable(spark, f"{folder}/features", key=["acct"])
        self._anchors = BatchTable(
            spark, f"{folder}/anchors", key=["acct"], fold={"event_day": "max"}
        )

    def initialise(
        self,
        transfers: DataFrame,
        predict_list: DataFrame,
        through_load_day: int,
        settings: FeatureSettings = FeatureSettings(),
    ) -> None:
        """Create the table from all batches up to ``through_load_day`` if it does not exist."""
        if self._table.batches():
            return
        loaded_transfers = transfers.where(col("load_day") <= through_load_day)
        feature_set = build_inference_set(loaded_transfers, predict_list, settings)
        feature_set.metadata.save(self._spark, self._folder)
        accounts = checkpoint(get_listed_accounts(predict_list))
        anchors = _anchors(
            prefilter_by_keys(
                to_ledger_rows(loaded_transfers), accounts, accounts.count()
            )
        )
        self._anchors.write(through_load_day, accounts.join(anchors, "acct", "left"))
        self._table.write(
            through_load_day,
            feature_set.predict.frame.withColumn("refreshed_on", lit(None).cast("int")),
        )

    def refresh(self, transfers: DataFrame, load_day: int) -> None:
        """Recompute and upsert features for stored accounts with ledger rows in the batch for ``load_day``.

        ``transfers`` must contain that batch and all earlier ones. It is scanned once and prefiltered
        to the rows near the affected accounts' lookback windows.
        """
        if _is_applied(self._table, load_day):
            return
        metadata = FeatureMetadata.load(self._spark, self._folder)
        batch_anchors = checkpoint(
            _anchors(to_ledger_rows(transfers.where(col("load_day") == load_day)))
        )
        self._anchors.write(
            load_day,
            batch_anchors.join(
                self._anchors.read(batch_anchors.select("acct")), "acct", "left_semi"
            ),
        )
        updated_anchors = checkpoint(
            self._anchors.read(self._anchors.rows_of(load_day).select("acct"))
        )

        loaded_transfers = transfers.where(
            col("load_day") <= max(load_day, *self._table.batches())
        )
        history_df = prefilter_history(
            to_ledger_rows(loaded_transfers, metadata.profile.amount_cap),
            updated_anchors,
            metadata.window_days,
        )
        ledger = KeyedRows.split(checkpoint(history_df), "acct")
        table = compute_latest_features(
            ledger,
            updated_anchors.select("acct"),
            metadata.profile.vocabulary,
            metadata.window_days,
        )
        self._table.write(
            load_day, table.frame.withColumn("refreshed_on", lit(load_day))
        )

    def read(self) -> FeatureTable:
        """Return the current features."""
        return FeatureTable(
            self._table.read(), FeatureMetadata.load(self._spark, self._folder).features
        )


def _anchors(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("acct").agg(day_after(F.max("txn_day")).alias("event_day"))


def _is_applied(table: BatchTable, load_day: int) -> bool:
    """Return whether the batch for ``load_day`` was already merged or included in the initial load."""
    applied_days = table.batches()
    if not applied_days:
        raise ValueError("initialise the table before applying a delivery")
    return load_day <= applied_days[0] or load_day in applied_days
