"""The feature stage: from transfers, alerts and a predict list to feature tables.

The ``build_*`` functions take tables whose days are already numbered; ``run_feature_job`` reads,
numbers and writes as well.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskledger.concurrency import run_concurrently
from riskledger.operators.day_numbers import (
    numbered_transfers,
    numbered_transfers_and_alerts,
)
from riskledger.operators.feature_table import FeatureTable
from riskledger.operators.features import (
    compute_latest_features,
    compute_window_features,
)
from riskledger.operators.keys import (
    KEY_COLUMNS,
    build_candidate_keys,
    get_listed_accounts,
    positive_keys,
    predict_anchors,
    training_keys,
)
from riskledger.operators.ledger import (
    Vocabulary,
    aggregate_account_volumes,
    build_ledger_with_volumes,
    get_ledger_accounts,
    build_ledger_with_profile,
)
from riskledger.operators.lookback import choose_window, filter_lookback_window
from riskledger.operators.measures import left_join_fill_zeros
from riskledger.operators.scaling import FeatureScaler
from riskledger.operators.skew import KeyedRows
from riskledger.settings import FeatureSettings
from riskledger.sources.deliveries import Inputs
from riskledger.sources.editions import Editions
from riskledger.sources.feature_files import METADATA_FILE, FeatureMetadata, FeatureSet
from riskledger.sources.files import HadoopFileSystem
from riskledger.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cohort:
    """Accounts with their anchor days and lookback window lengths.

    Attributes:
        ledger: The source ledger for the lookback windows.
        keys: ``side``, ``acct``, ``event_day``, ``label``, ``is_unlabeled`` and ``window_days``.
        longest_window: The maximum ``window_days``.
    """

    ledger: KeyedRows
    keys: DataFrame
    longest_window: int

    @classmethod
    def choose(
        cls,
        ledger: KeyedRows,
        alerts: DataFrame,
        predict_list: DataFrame | None = None,
        settings: FeatureSettings = FeatureSettings(),
        volumes: DataFrame | None = None,
    ) -> Cohort:
        """Assign anchor days to the training accounts and, if provided, the accounts in ``predict_list``.

        The lookback is widened as needed, independently for the train and predict sides. If ``volumes``
        is omitted, it is computed from the ledger with `aggregate_account_volumes`.
        """
        volumes = aggregate_account_volumes(ledger) if volumes is None else volumes
        candidate_keys = checkpoint(
            build_candidate_keys(volumes, positive_keys(alerts))
        )
        key_builders = {
            "train": partial(
                training_keys, ledger, candidate_keys, settings.neg_pos_ratio
            )
        }
        if predict_list is not None:
            # An account without transfers has an empty window regardless of its anchor day.
            key_builders["predict"] = partial(
                predict_anchors, predict_list, candidate_keys, table_last_day=None
            )

        def build_keys_with_window(side: str) -> tuple[DataFrame, int]:
            keys = checkpoint(key_builders[side]())
            window_days = choose_window(ledger, keys, settings, side)
            return (
                keys.withColumns({"side": lit(side), "window_days": lit(window_days)}),
                window_days,
            )

        key_dfs, window_lengths = zip(
            *run_concurrently(
                alerts.sparkSession,
                [partial(build_keys_with_window, side) for side in key_builders],
            )
        )
        all_keys = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), key_dfs
        )
        return cls(
            ledger,
            all_keys.select("side", *KEY_COLUMNS, "window_days"),
            max(window_lengths),
        )

    def window(self) -> KeyedRows:
        """Return the ledger rows in each key's lookback window, joined with the key columns."""
        return filter_lookback_window(self.ledger, self.keys, col("window_days"))

    def features(self, vocabulary: Vocabulary) -> FeatureTable:
        """Compute unscaled features for all keys in one pass, filling empty windows with zeros.

        Windows shared by the train and predict sides, such as those of listed hub accounts, are aggregated once.
        """
        key_cols = ["acct", "event_day", "window_days"]
        window_rows = filter_lookback_window(
            self.ledger,
            checkpoint(self.keys.select(*key_cols).distinct()),
            col("window_days"),
        )
        table = compute_window_features(
            window_rows, key_cols, vocabulary, self.longest_window
        )
        return table.transform(
            lambda df: left_join_fill_zeros(self.keys, df, key_cols).drop(
                "event_day", "window_days"
            )
        )


def build_feature_set(
    transfers: DataFrame,
    alerts: DataFrame,
    predict_list: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> FeatureSet:
    """Build the training and prediction tables, both scaled with caps fitted on the training table."""
    ledger, profile, volumes = build_ledger_with_volumes(
        transfers, settings.amount_quantile
    )
    cohort = Cohort.choose(ledger, alerts, predict_list, settings, volumes)
    table = cohort.features(profile.vocabulary).transform(checkpoint)
    train = table.transform(lambda df: df.where("side = 'train'").drop("side"))
    predict = table.transform(
        lambda df: df.where("side = 'predict'").drop("side", "label", "is_unlabeled")
    )

    counts_df = table.frame.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)", "count_if(side = 'predict')"
    )
    scaler, (positive_count, unlabeled_count, predict_count) = run_concurrently(
        transfers.sparkSession,
        [lambda: FeatureScaler.fit(train, settings.cap_quantiles), counts_df.first],
    )
    log.info(
        "%d features for %d training accounts (%d alerted, %d unlabelled) and %d accounts to score",
        len(table.features),
        positive_count + unlabeled_count,
        positive_count,
        unlabeled_count,
        predict_count,
    )
    metadata = FeatureMetadata(
        table.features, settings.window_days, settings.neg_pos_ratio, scaler, profile
    )
    return FeatureSet(scaler.apply(train), scaler.apply(predict), metadata)


def build_inference_set(
    transfers: DataFrame,
    predict_list: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    like: FeatureMetadata | None = None,
) -> FeatureSet:
    """Build only the prediction table, which does not require alerts.

    The table is unscaled unless ``like`` provides a training run's metadata. In that case it reuses
    the run's lookback, features and scaling, plus its amount cap and categories if they were recorded.
    """
    window_days = like.window_days if like else settings.window_days
    ledger, profile = build_ledger_with_profile(
        transfers, settings.amount_quantile, like and like.profile
    )
    table = compute_latest_features(
        ledger,
        checkpoint(get_listed_accounts(predict_list)),
        profile.vocabulary,
        window_days,
    )
    metadata = FeatureMetadata(
        table.features, window_days, profile=profile, inference_only=True
    )
    if like is None:
        return FeatureSet(None, table, metadata)
    scaled_table = like.scaler.apply(
        table.conform(like.features, ignore_case=like.profile is None)
    )
    return FeatureSet(
        None,
        scaled_table,
        replace(metadata, features=like.features, scaler=like.scaler),
    )


def run_feature_job(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str,
    settings: FeatureSettings = FeatureSettings(),
    inference_only: bool = False,
    like: FeatureMetadata | None = None,
) -> FeatureSet:
    """Read inputs with day numbers or calendar dates, and write the feature tables and their metadata.

    The tables are published as the current version of ``output_dir``, superseding any earlier run, then
    read back and returned. With ``inference_only``, alerts are not read; see ``build_inference_set``.

    Raises:
        UnusableDatesError: A table has no valid dates, or the two tables use different date representations.
    """
    if like and not inference_only:
        raise ValueError(
            "a training run fits its own scaling; only inference can follow an earlier run"
        )
    provenance = _build_run_provenance(spark, inputs, settings, inference_only)
    transfers = inputs.read_transfers(spark)
    predict_list = inputs.read_predict_list(spark)
    if inference_only:
        transfers = numbered_transfers(transfers)
        alerts = None
    else:
        transfers, alerts = numbered_transfers_and_alerts(
            transfers, inputs.read_alerts(spark)
        )
    if predict_list is None:
        predict_list = get_ledger_accounts(transfers)

    if alerts is None:
        feature_set = build_inference_set(transfers, predict_list, settings, like)
    else:
        feature_set = build_feature_set(transfers, alerts, predict_list, settings)
    with Editions(spark, output_dir).publishing(provenance) as version_dir:
        feature_set.save(version_dir)
    log.info("feature tables and metadata are in %s", version_dir)
    return FeatureSet.load(spark, version_dir)


def resolve_feature_folder(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` if it directly contains feature files, otherwise the path of its current version."""
    return (
        folder
        if HadoopFileSystem(spark).exists(f"{folder}/{METADATA_FILE}")
        else Editions(spark, folder).current()
    )


def is_up_to_date(
    spark: SparkSession, inputs: Inputs, output_dir: str, settings: FeatureSettings
) -> bool:
    """Return whether ``output_dir`` holds training features built from the same, unchanged files and settings."""
    return Editions(spark, output_dir).notes() == _build_run_provenance(
        spark, inputs, settings, inference_only=False
    )


def _build_run_provenance(
    spark: SparkSession, inputs: Inputs, settings: FeatureSettings, inference_only: bool
) -> dict[str, Any]:
    """Build a run's provenance, round-tripped through JSON so it can be compared with a saved copy."""
    provenance = {
        "inputs": asdict(inputs),
        "settings": asdict(settings),
        "inference_only": inference_only,
    }
    return json.loads(json.dumps(provenance | {"files": inputs.fingerprint(spark)}))
