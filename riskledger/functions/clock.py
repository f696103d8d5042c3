"""Time-of-day parsing and derived features for transfers."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import floor, length, substring_index, when

BIN_MINUTES = 5
# Hour ranges as (inclusive start, exclusive end).
NIGHT_HOURS = (22, 6)
PEAK_HOURS = ((9, 12), (14, 17))

HOUR_MINUTE_PATTERN = r"^ *[0-9]{1,4} *: *[0-9]{1,4} *(?::|\z)"
DIGITS_ONLY_PATTERN = r"^[0-9]{1,9}\z"


def minute_of_day(time: Column) -> Column:
    """Parse ``H:MM[:...]``, four-digit ``HHMM`` or a plain minute count into minutes since midnight.

    Other formats return null. There is no range check, so ``25:00`` returns 1500.
    """
    hours = substring_index(time, ":", 1).try_cast("int")
    minutes = substring_index(substring_index(time, ":", 2), ":", -1).try_cast("int")
    time_int = time.try_cast("int")
    hhmm_minutes = floor(time_int / 100).cast("int") * 60 + time_int % 100
    return when(time.rlike(HOUR_MINUTE_PATTERN), hours * 60 + minutes).when(
        time.rlike(DIGITS_ONLY_PATTERN),
        when(length(time) == 4, hhmm_minutes).otherwise(time_int),
    )


def time_bin(minute: Column, width: int = BIN_MINUTES) -> Column:
    """Return the start minute of the bin containing ``minute``."""
    return minute - minute % width


def night_flag(minute: Column, hours: tuple[int, int] = NIGHT_HOURS) -> Column:
    """Return 1 within the overnight hour range, 0 outside it, or null if ``minute`` is null."""
    start_hour, end_hour = hours
    return (~minute.between(60 * end_hour, 60 * start_hour - 1)).cast("int")


def peak_flag(
    minute: Column, periods: Sequence[tuple[int, int]] = PEAK_HOURS
) -> Column:
    """Return 1 within peak banking hours, 0 outside them, or null if ``minute`` is null."""
    conditions = [minute.between(60 * start, 60 * end - 1) for start, end in periods]
    return reduce(operator.or_, conditions).cast("int")
