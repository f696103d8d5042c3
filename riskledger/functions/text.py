"""Clean account ids and parse numbers from string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, substring, when

from riskledger.functions.numeric import finite

TRIM_PATTERN = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_id(raw: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from an id, returning null if the result is empty.

    Case and leading zeros are preserved. Nearly all ids start and end with visible ASCII characters
    and take a fast path that skips the much slower regex.
    """
    text = raw.cast("string")
    encoded = text.cast("binary")
    visible_ascii_range = (lit(b"!"), lit(b"~"))
    is_trimmed = encoded.between(*visible_ascii_range) & substring(
        encoded, -1, 1
    ).between(*visible_ascii_range)
    return when(is_trimmed, text).otherwise(
        null_if_empty(regexp_replace(text, TRIM_PATTERN, ""))
    )


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces; return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))
