"""Shared CLI options and helpers that build settings from them."""

from __future__ import annotations

import inspect
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from riskledger.settings import BoostingSettings, FeatureSettings, ScoringSettings
from riskledger.sources.deliveries import Inputs

OUTPUT_VERSIONS_HELP = "folder in which each run publishes a new edition"


def add_command(
    subparsers: Action,
    name: str,
    action: Callable[[SparkSession, Namespace], None],
    output_help: str = OUTPUT_VERSIONS_HELP,
    summary: str | None = None,
) -> ArgumentParser:
    """Add a subcommand with a required ``--output``, using ``summary`` or the action's docstring as help text."""
    summary = summary or get_docstring_summary(action)
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.add_argument("--output", required=True, metavar="FOLDER", help=output_help)
    parser.set_defaults(action=action)
    return parser


def get_docstring_summary(obj: object) -> str:
    """Return the summary line of a docstring as plain text."""
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def add_numeric_option(
    parser: ArgumentParser, flag: str, default: float, help_text: str
) -> None:
    """Add a numeric option whose type is inferred from its default."""
    parser.add_argument(
        flag,
        type=type(default),
        default=default,
        metavar="N",
        help=f"{help_text} (default {default})",
    )


def add_input_options(parser: ArgumentParser) -> None:
    """Add options for the transfer and alert paths and the feature settings."""
    parser.add_argument(
        "--transfers",
        required=True,
        metavar="PATH",
        help="CSV file, folder or glob, or *.parquet",
    )
    parser.add_argument("--alerts", metavar="PATH", help="reports of misused accounts")
    parser.add_argument(
        "--date-format",
        metavar="PATTERN",
        help="Spark pattern of unusual dates, such as yyyy/M/d",
    )
    add_numeric_option(
        parser,
        "--window-days",
        FeatureSettings.window_days,
        "days that the features look back",
    )
    add_numeric_option(
        parser,
        "--neg-pos-ratio",
        FeatureSettings.neg_pos_ratio,
        "unlabelled accounts per alerted one",
    )


def add_training_options(parser: ArgumentParser) -> None:
    """Add options for classifier training."""
    add_numeric_option(
        parser, "--max-trees", BoostingSettings.max_trees, "most trees per model"
    )
    add_numeric_option(
        parser,
        "--unlabeled-weight",
        ScoringSettings.unlabeled_weight,
        "weight of accounts without an alert",
    )


def add_rate_options(parser: ArgumentParser) -> None:
    """Add options that control how many accounts are flagged."""
    add_numeric_option(
        parser,
        "--flag-rate",
        ScoringSettings.flag_rate,
        "share of the accounts to flag",
    )
    add_numeric_option(
        parser, "--rate-shift", ScoringSettings.rate_shift, "added to the flag rate"
    )


def build_inputs(options: Namespace) -> Inputs:
    """Build the input configuration from the parsed options."""
    predict_list = getattr(options, "predict_list", None)
    return Inputs(options.transfers, options.alerts, predict_list, options.date_format)


def build_feature_settings(options: Namespace) -> FeatureSettings:
    """Build the feature settings from the parsed options."""
    return FeatureSettings(
        window_days=options.window_days, neg_pos_ratio=options.neg_pos_ratio
    )


def build_scoring_settings(options: Namespace) -> ScoringSettings:
    """Build the scoring settings, using defaults for options the subcommand doesn't define."""

    def select_options(*names: str) -> dict[str, float]:
        return {name: getattr(options, name) for name in names if name in options}

    boosting = BoostingSettings(**select_options("max_trees"))
    return ScoringSettings(
        boosting, **select_options("unlabeled_weight", "flag_rate", "rate_shift")
    )
