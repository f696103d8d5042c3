"""Helpers for comparing Spark results with reference SQL results and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_names_and_types(actual) == _column_names_and_types(expected)
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _column_names_and_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def pairwise_auc(labels: ArrayLike, scores: ArrayLike) -> float:
    """Compute the AUC from its definition, by comparing every positive with every negative."""
    is_positive = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return (
        float(
            np.mean(np.sign(scores[is_positive, None] - scores[None, ~is_positive])) + 1
        )
        / 2
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted in ascending order."""
    columns = columns or tuple(df.columns)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
