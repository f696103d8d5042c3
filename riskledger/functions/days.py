"""Date string parsing and day-number arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, try_add, when

ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
COMPACT_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"


def calendar_date(text: Column) -> Column:
    """Parse ``yyyyMMdd`` or ``yyyy-MM-dd``, returning null for other formats and invalid dates.

    Any time component after ``yyyy-MM-dd`` is ignored, so time zones cannot shift the date.
    """
    compact_as_iso = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso_date = when(text.rlike(ISO_DATE_PATTERN), text.substr(1, 10)).when(
        text.rlike(COMPACT_DATE_PATTERN), compact_as_iso
    )
    return iso_date.try_cast("date")


def day_after(day: Column) -> Column:
    """Return the next day number."""
    return try_add(day, lit(1))


def days_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` for two day-number columns, computed as a long to avoid overflow."""
    return col(end_col).cast("long") - col(start_col)
