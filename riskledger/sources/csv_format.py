"""The CSV dialect for all input and output, and the parsing expressions shared by the readers.

Fields are separated by commas and records by LF or CRLF, which may be mixed. A leading byte-order mark
and empty lines are skipped. A double-quoted field may contain commas, line breaks and doubled quotes; a
backslash is not an escape character. Each file's columns are resolved from its own header. Missing columns,
missing fields and empty fields are null, extra fields are dropped, and all other text is preserved.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
OPEN_QUOTE = r'"(?:[^"]++|"")*+'
FIELD = rf'(?:{OPEN_QUOTE}")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = rf"(?!\r?\n|\z){FIELD}(?:,{FIELD})*+"


class CsvSource(Protocol):
    """A set of CSV files, each identified by a ``file_id``."""

    def records(self, columns: Sequence[str], numbered: bool = False) -> DataFrame:
        """Return ``file_id`` and ``columns`` as strings; ``numbered`` adds a 1-based ``record_no`` per file."""


def split_record(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    unquoted_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD}),"), 1), _unquote
    )
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def select_field_exprs(num_columns: int) -> list[str]:
    """Return SQL selecting ``fields`` at the first ``num_columns`` ``positions``; empty or missing fields are null."""
    return [
        f"nullif(get(fields, positions[{i}]), '') AS _c{i}" for i in range(num_columns)
    ]


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf"^(?:(?!{OPEN_QUOTE}\z){FIELD},)*+{OPEN_QUOTE}\z"
    )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
