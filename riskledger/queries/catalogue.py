"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskledger.queries import (
    accounts,
    estimates,
    features,
    files,
    incremental,
    models,
    network,
    scaling,
    scores,
    transfers,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order.
QUERY_MODULES = (
    files,
    transfers,
    accounts,
    windows,
    features,
    scaling,
    models,
    scores,
    network,
    incremental,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions with the signature ``(spark, folder)``, keyed by name in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "folder"]
    }
