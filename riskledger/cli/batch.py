"""Batch commands that build features, train models and flag accounts."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import SparkSession

from riskledger.cli import arguments
from riskledger.plans.feature_job import resolve_feature_folder, run_feature_job
from riskledger.plans.full_job import run_full_job
from riskledger.plans.scoring_job import flag_with_saved_model, run_scoring_job
from riskledger.sources.feature_files import FeatureMetadata, FeatureSet


def add_commands(subparsers: Action) -> None:
    """Register the ``run``, ``features``, ``score`` and ``rescore`` subcommands."""
    run_parser = arguments.add_command(subparsers, "run", _run_pipeline)
    _add_feature_options(run_parser)
    _add_ensemble_options(run_parser)
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse completely written feature tables of a stopped run",
    )

    features_parser = arguments.add_command(subparsers, "features", _run_features)
    _add_feature_options(features_parser)
    features_parser.add_argument(
        "--inference-only",
        action="store_true",
        help="read no alerts; write only the predict table",
    )
    features_parser.add_argument(
        "--like",
        metavar="FOLDER",
        help="infer with the features and scaling of this training run",
    )

    score_parser = arguments.add_command(subparsers, "score", _score)
    score_parser.add_argument(
        "--features",
        required=True,
        metavar="FOLDER",
        help="output of the features command",
    )
    _add_ensemble_options(score_parser)

    rescore_parser = arguments.add_command(subparsers, "rescore", _rescore)
    rescore_parser.add_argument(
        "--features", required=True, metavar="FOLDER", help="output of features --like"
    )
    rescore_parser.add_argument(
        "--model", required=True, metavar="FOLDER", help="what --save-model wrote"
    )
    _add_decision_options(rescore_parser)


def _run_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Build features, train and flag accounts in one run."""
    run_full_job(
        spark,
        arguments.build_inputs(options),
        options.output,
        arguments.build_feature_settings(options),
        arguments.build_scoring_settings(options),
        model_folder=options.save_model,
        single_file=options.single_file,
        resume=options.resume,
    )


def _run_features(spark: SparkSession, options: Namespace) -> None:
    """Build the feature tables and their metadata."""
    train_metadata = (
        FeatureMetadata.load(spark, resolve_feature_folder(spark, options.like))
        if options.like
        else None
    )
    inference_only = options.inference_only or train_metadata is not None
    settings = arguments.build_feature_settings(options)
    run_feature_job(
        spark,
        arguments.build_inputs(options),
        options.output,
        settings,
        inference_only,
        train_metadata,
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Train on feature tables and flag accounts."""
    settings = arguments.build_scoring_settings(options)
    run_scoring_job(
        spark,
        options.features,
        options.output,
        settings,
        options.save_model,
        options.single_file,
    )


def _rescore(spark: SparkSession, options: Namespace) -> None:
    """Flag accounts with a saved ensemble."""
    settings = arguments.build_scoring_settings(options)
    predict_features = FeatureSet.load(
        spark, resolve_feature_folder(spark, options.features)
    ).predict
    flag_with_saved_model(
        predict_features, options.model, options.output, settings, options.single_file
    )


def _add_feature_options(parser: ArgumentParser) -> None:
    arguments.add_input_options(parser)
    parser.add_argument(
        "--predict-list",
        metavar="PATH",
        help="accounts to score; all active accounts without it",
    )


def _add_ensemble_options(parser: ArgumentParser) -> None:
    arguments.add_training_options(parser)
    parser.add_argument(
        "--save-model", metavar="FOLDER", help="keep the trained ensemble here"
    )
    _add_decision_options(parser)


def _add_decision_options(parser: ArgumentParser) -> None:
    arguments.add_rate_options(parser)
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="write single files instead of folders of parts",
    )
