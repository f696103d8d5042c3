"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskledger.cli import batch, incremental, reports
from riskledger.session import start_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand, starting a SparkSession if none is given."""
    parser = argparse.ArgumentParser(
        prog="riskledger", description="Find misused accounts in bank transfers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (batch, incremental, reports):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskledger").setLevel(logging.INFO)
    try:
        options.action(spark or start_session(), options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
