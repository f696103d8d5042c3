"""Commands for data validation, backtesting and predefined queries."""

from __future__ import annotations

from argparse import Action, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from riskledger.cli import arguments
from riskledger.plans.backtest import HORIZON_DAYS, run_backtest_job
from riskledger.plans.intake import run_intake_job
from riskledger.queries.catalogue import all_queries
from riskledger.sources.tables import read_transfer_table


def add_commands(subparsers: Action) -> None:
    """Register the ``validate``, ``backtest`` and ``query`` subcommands."""
    validate_parser = arguments.add_command(subparsers, "validate", _validate)
    validate_parser.add_argument(
        "--transfers",
        required=True,
        metavar="PATH",
        help="Parquet table of delivered transfers",
    )

    backtest_parser = arguments.add_command(subparsers, "backtest", _backtest)
    arguments.add_input_options(backtest_parser)
    arguments.add_training_options(backtest_parser)
    arguments.add_rate_options(backtest_parser)
    arguments.add_numeric_option(
        backtest_parser, "--horizon-days", HORIZON_DAYS, "last days to hold back"
    )

    queries = all_queries()
    query_parser = arguments.add_command(
        subparsers, "query", _run_query, output_help="new Parquet table for the result"
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds each table as <name>.parquet",
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {arguments.get_docstring_summary(query_fn)}"
        for name, query_fn in queries.items()
    )


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Count data quality issues in the input transfers and quarantine unusable rows."""
    run_intake_job(read_transfer_table(spark, options.transfers), options.output)


def _backtest(spark: SparkSession, options: Namespace) -> None:
    """Train with the most recent days held out and evaluate scores against the holdout alerts."""
    settings = arguments.build_feature_settings(
        options
    ), arguments.build_scoring_settings(options)
    run_backtest_job(
        spark,
        arguments.build_inputs(options),
        options.output,
        options.horizon_days,
        *settings,
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    all_queries()[options.name](spark, options.tables).write.parquet(options.output)
