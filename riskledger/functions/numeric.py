"""Null-aware numeric expressions that never raise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, log1p, signum, try_divide, when


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float | None, high: float | None) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls. A bound of ``None`` is not applied."""
    clamped = value
    if high is not None:
        clamped = when(value > high, high).otherwise(clamped)
    if low is not None:
        clamped = when(value < low, low).otherwise(clamped)
    return clamped


def clip_magnitude(value: Column, cap: float | None) -> Column:
    """Clip a value to ``[-cap, cap]``, or return it unchanged if ``cap`` is ``None``."""
    return value if cap is None else clamp(value, -cap, cap)


def log_scale(value: Column) -> Column:
    """Return ``ln(1 + max(value, 0))``."""
    return log1p(clamp(value, 0.0, None))


def signed_log_scale(value: Column) -> Column:
    """Return ``sign(value) * ln(1 + |value|)``."""
    return signum(value) * log1p(F.abs(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Return the aggregate sum of non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sigmoid(value: Column) -> Column:
    """Return ``1 / (1 + exp(-value))``."""
    return 1.0 / (1.0 + exp(-value))
