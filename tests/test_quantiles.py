"""Tests for exact quantiles against a sort-based reference implementation."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskledger.operators.quantiles import exact_quantiles
from riskledger.small_tables import create_small_dataframe

QUANTILE_LEVELS = (0, 0.005, 0.15, 0.5, 0.995, 1)


def expected_quantile(values, level):
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(str(level)) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return float(lower + (upper - lower) * (position - math.floor(position)))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
@example([-1.7e308, 1.7e308])
@example([0.0, -0.0, 5e-324, -5e-324])
@example([1 + step * 2**-52 for step in range(30)])
def test_matches_reference_for_arbitrary_finite_values(spark, values):
    df = create_small_dataframe(spark, zip(values), "value double")
    assert exact_quantiles(df, ["value"], QUANTILE_LEVELS) == [
        tuple(expected_quantile(values, level) for level in QUANTILE_LEVELS)
    ]


def test_multi_pass_quantiles_on_clustered_and_duplicate_values(spark):
    df = spark.range(60_000).selectExpr(
        "if(id = 0, 1.01D, 1 + id * 1e-14) AS clustered",
        "if(id % 3 = 0, 7D, 7 + sin(id) / 100) AS repeated",
    )
    pandas_df = df.toPandas()
    for column, quantiles in zip(
        df.columns, exact_quantiles(df, df.columns, QUANTILE_LEVELS)
    ):
        np.testing.assert_allclose(
            quantiles, np.quantile(pandas_df[column], QUANTILE_LEVELS), rtol=1e-15
        )


def test_ignores_null_and_non_finite_values(spark):
    values = [10.0, 20.0, 30.0, 40.0, 1000.0, None, math.nan, math.inf]
    df = create_small_dataframe(
        spark, [(value, None) for value in values], "some double, none double"
    )
    assert exact_quantiles(df, ["some", "none"], [0.005, 0.995]) == [
        (10.2, 980.8),
        None,
    ]


def test_rejects_out_of_range_levels(spark):
    with pytest.raises(ValueError, match="levels"):
        exact_quantiles(spark.range(3), ["id"], [99.5])
