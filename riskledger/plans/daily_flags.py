"""Score the listed accounts after each daily load with a frozen ensemble and record the flag history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from riskledger.models.ensemble import RiskEnsemble, train_ensemble
from riskledger.models.fusion import SCORE_COLUMNS
from riskledger.operators.features import compute_latest_features
from riskledger.operators.keys import get_last_transaction_days, predict_anchors
from riskledger.operators.ledger import build_account_ledger, get_max_txn_day
from riskledger.plans.feature_job import build_feature_set
from riskledger.plans.scoring_job import decide, deliver
from riskledger.settings import ScoringSettings
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.batch_table import BatchTable
from riskledger.sources.editions import Editions
from riskledger.sources.feature_files import FeatureMetadata
from riskledger.sources.score_files import read_results
from riskledger.workspace import checkpoint

HISTORY_SCHEMA = (
    "run_day int, acct string, event_day int, window_rows bigint, final_score double, meta_cal double, "
    "rank_score double, predict int, flag_change string"
)


class DailyFlags:
    """Daily scoring job that stores the frozen ``model``, run ``history`` and latest results in one folder.

    The latest results are always published to ``results/decisions.csv`` and ``results/scores.csv``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ScoringSettings = ScoringSettings(),
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._model_folder = f"{folder}/model"
        self._results = f"{folder}/results"
        self._history = BatchTable(spark, f"{folder}/history", day_column="run_day")

    def train(self, transfers: DataFrame, alerts: DataFrame, through_day: int) -> None:
        """Fit caps, categories and models on data loaded or reported by ``through_day``, unless already fitted."""
        if Editions(self._spark, self._model_folder).notes() is not None:
            return
        train_alerts = alerts.where(col("event_date") <= through_day)
        feature_set = build_feature_set(
            transfers.where(col("load_day") <= through_day),
            train_alerts,
            train_alerts.limit(0),
        )
        feature_set.metadata.save(self._spark, self._model_folder)
        train_ensemble(feature_set.train, self._settings).ensemble.save(
            self._spark, self._model_folder
        )

    def run(self, transfers: DataFrame, predict_list: DataFrame, run_day: int) -> None:
        """Score the listed accounts on transfers loaded by ``run_day``, publish the results and append to the history.

        Idempotent: rerunning a completed day is a no-op, and an interrupted run can be retried.
        """
        completed_days = self._history.batches()
        if run_day in completed_days:
            return
        if completed_days and run_day < completed_days[-1]:
            raise ValueError(
                f"day {run_day} would replace the newer results of day {completed_days[-1]}"
            )

        loaded_transfers = transfers.where(col("load_day") <= run_day)
        metadata = FeatureMetadata.load(self._spark, self._model_folder)
        anchors = checkpoint(
            predict_anchors(
                predict_list,
                get_last_transaction_days(loaded_transfers),
                get_max_txn_day(loaded_transfers),
            )
        )
        ledger = build_account_ledger(loaded_transfers, metadata.profile.amount_cap)
        table = compute_latest_features(
            ledger, anchors, metadata.profile.vocabulary, metadata.window_days
        )
        table = table.transform(checkpoint)
        ensemble = RiskEnsemble.load(self._spark, self._model_folder)
        deliver(
            decide(ensemble, metadata.scaler.apply(table), self._settings),
            self._results,
            single_file=True,
        )

        results_df = table.frame.join(
            read_results(self._spark, self._results, SCORE_COLUMNS), "acct"
        )
        previous_df = (
            self._history.rows_of(completed_days[-1])
            if completed_days
            else results_df.limit(0)
        )
        comparison_df = results_df.join(
            previous_df.select("acct", col("predict").alias("previous")), "acct", "left"
        )
        flag_delta = col("predict") - zeroifnull("previous")
        history_df = comparison_df.select(
            lit(run_day).alias("run_day"),
            "acct",
            "event_day",
            col("tx_cnt").cast("long").alias("window_rows"),
            *SCORE_COLUMNS,
            "predict",
            when(flag_delta > 0, "flagged")
            .when(flag_delta < 0, "cleared")
            .otherwise("same")
            .alias("flag_change"),
        )
        self._history.write(run_day, history_df)

    def history(self) -> DataFrame:
        """Return the scores, decision and ``flag_change`` for each account in every run."""
        return (
            self._history.read()
            if self._history.batches()
            else create_small_dataframe(self._spark, [], HISTORY_SCHEMA)
        )
