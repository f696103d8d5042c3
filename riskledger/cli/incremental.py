"""Commands that incrementally update tables from daily loads or file streams."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskledger.cli import arguments
from riskledger.models.live_model import LiveModel
from riskledger.plans.daily_flags import DailyFlags
from riskledger.plans.daily_updates import DailyTotals, StoredInferenceFeatures
from riskledger.plans.feature_job import resolve_feature_folder
from riskledger.sources.deliveries import Inputs
from riskledger.sources.feature_files import FeatureSet
from riskledger.sources.tables import ALERT_SCHEMA, TRANSFER_SCHEMA, read_transfer_table
from riskledger.streaming.activity import ActivityTracker
from riskledger.streaming.alerts import AlertLookback, PositiveKeyTracker
from riskledger.streaming.arrivals import read_arrivals
from riskledger.streaming.features import FeatureTracker, ScoreTracker
from riskledger.streaming.job import StreamJob
from riskledger.streaming.ledger import BurstDetector, LedgerIngest

FEED_SCHEMAS = {"transfers": TRANSFER_SCHEMA, "alerts": ALERT_SCHEMA}
# Streaming jobs whose only inputs are their feeds.
BASIC_STREAM_JOBS = {
    "ledger": (LedgerIngest, ["transfers"]),
    "activity": (ActivityTracker, ["transfers"]),
    "bursts": (BurstDetector, ["transfers"]),
    "features": (FeatureTracker, ["transfers"]),
    "positives": (PositiveKeyTracker, ["alerts"]),
    "alert-lookback": (AlertLookback, ["transfers", "alerts"]),
}


def add_commands(subparsers: Action) -> None:
    """Register the ``update``, ``stream`` and ``live-model`` subcommands."""
    update_subparsers = _add_command_group(
        subparsers, "update", "Apply one end-of-day delivery to a stored table."
    )
    _add_delivery_options(_add_job(update_subparsers, "totals", _update_totals))
    features_parser = _add_job(update_subparsers, "features", _update_features)
    _add_delivery_options(features_parser)
    features_parser.add_argument(
        "--predict-list",
        required=True,
        metavar="PATH",
        help="accounts to keep features of",
    )
    flags_parser = _add_job(update_subparsers, "flags", _update_flags)
    _add_delivery_options(flags_parser)
    flags_parser.add_argument(
        "--alerts",
        required=True,
        metavar="PATH",
        help="Parquet table of the alerts to train on",
    )
    flags_parser.add_argument(
        "--predict-list", required=True, metavar="PATH", help="accounts to score"
    )
    arguments.add_training_options(flags_parser)

    stream_subparsers = _add_command_group(
        subparsers, "stream", "Keep a stored table current as files arrive."
    )
    for name, (job_type, feeds) in BASIC_STREAM_JOBS.items():
        stream_parser = _add_job(
            stream_subparsers,
            name,
            _run_stream,
            arguments.get_docstring_summary(job_type),
        )
        stream_parser.set_defaults(job_type=job_type)
        _add_stream_options(stream_parser, feeds)
    scores_parser = _add_job(stream_subparsers, "scores", _stream_scores)
    _add_stream_options(scores_parser, ["transfers"])
    scores_parser.add_argument(
        "--model",
        required=True,
        metavar="FOLDER",
        help="output of the live-model command",
    )
    scores_parser.add_argument(
        "--predict-list", required=True, metavar="PATH", help="accounts to score"
    )

    live_model_parser = arguments.add_command(
        subparsers, "live-model", _train_streaming_model
    )
    live_model_parser.add_argument(
        "--features",
        required=True,
        metavar="FOLDER",
        help="output of the features command",
    )
    arguments.add_training_options(live_model_parser)


def _update_totals(spark: SparkSession, options: Namespace) -> None:
    """Merge a daily load into the totals per account and day."""
    transfers = read_transfer_table(spark, options.transfers)
    totals = DailyTotals(spark, options.output)
    totals.initialise(transfers, through_load_day=options.load_day - 1)
    totals.merge(transfers, options.load_day)
    _write_snapshot(totals.read, options)


def _update_features(spark: SparkSession, options: Namespace) -> None:
    """Refresh stored features for the predict-list accounts affected by a daily load."""
    transfers = read_transfer_table(spark, options.transfers)
    feature_store = StoredInferenceFeatures(spark, options.output)
    feature_store.initialise(
        transfers,
        _read_predict_list(spark, options),
        through_load_day=options.load_day - 1,
    )
    feature_store.refresh(transfers, options.load_day)
    _write_snapshot(lambda: feature_store.read().frame, options)


def _update_flags(spark: SparkSession, options: Namespace) -> None:
    """Flag predict-list accounts after a daily load, using the ensemble trained on the first run."""
    transfers = read_transfer_table(spark, options.transfers)
    flags = DailyFlags(spark, options.output, arguments.build_scoring_settings(options))
    flags.train(
        transfers,
        spark.read.schema(ALERT_SCHEMA).parquet(options.alerts),
        through_day=options.load_day,
    )
    flags.run(transfers, _read_predict_list(spark, options), options.load_day)
    _write_snapshot(flags.history, options)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    _follow(options.job_type(spark, options.output), options)


def _stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Rescore predict-list accounts with a saved classifier as their transfers arrive."""
    _follow(
        ScoreTracker(
            spark, options.output, options.model, _read_predict_list(spark, options)
        ),
        options,
    )


def _train_streaming_model(spark: SparkSession, options: Namespace) -> None:
    """Train a single classifier for streaming inference."""
    feature_set = FeatureSet.load(
        spark, resolve_feature_folder(spark, options.features)
    )
    LiveModel.fit(feature_set, arguments.build_scoring_settings(options)).save(
        spark, options.output
    )


def _follow(job: StreamJob, options: Namespace) -> None:
    streams = [
        read_arrivals(
            job.spark,
            getattr(options, feed),
            FEED_SCHEMAS[feed],
            options.files_per_batch,
        )
        for feed in options.feeds
    ]
    job.start(*streams, interval=options.every).awaitTermination()
    _write_snapshot(job.result, options)


def _write_snapshot(read_rows: Callable[[], DataFrame], options: Namespace) -> None:
    if options.snapshot:
        read_rows().write.parquet(options.snapshot)


def _read_predict_list(spark: SparkSession, options: Namespace) -> DataFrame:
    return Inputs(
        options.transfers, predict_list=options.predict_list
    ).read_predict_list(spark)


def _add_command_group(subparsers: Action, name: str, summary: str) -> Action:
    return subparsers.add_parser(
        name, help=summary, description=summary
    ).add_subparsers(required=True, metavar="job")


def _add_job(
    subparsers: Action,
    name: str,
    action: Callable[[SparkSession, Namespace], None],
    summary: str | None = None,
) -> ArgumentParser:
    parser = arguments.add_command(
        subparsers,
        name,
        action,
        "folder of the job's tables; the same in every run",
        summary,
    )
    parser.add_argument(
        "--snapshot",
        metavar="PATH",
        help="afterwards, copy the current rows to this new Parquet table",
    )
    return parser


def _add_delivery_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--transfers",
        required=True,
        metavar="PATH",
        help="Parquet table of the deliveries so far",
    )
    parser.add_argument(
        "--load-day",
        required=True,
        type=int,
        metavar="DAY",
        help="the delivery to apply",
    )


def _add_stream_options(parser: ArgumentParser, feeds: Sequence[str]) -> None:
    for feed in feeds:
        parser.add_argument(
            f"--{feed}",
            required=True,
            metavar="FOLDER",
            help=f"where Parquet files of {feed} arrive",
        )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 hour'; else catch up and stop",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="most new files of a feed in one batch",
    )
    parser.set_defaults(feeds=feeds)
