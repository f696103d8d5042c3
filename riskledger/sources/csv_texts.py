"""Parse CSV files stored in a table column, which Spark's built-in reader doesn't support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    substr,
    when,
)

from riskledger.sources.csv_format import (
    BYTE_ORDER_MARK,
    RECORD,
    split_record,
    select_field_exprs,
    strip_trailing_cr,
)


class CsvTexts:
    """CSV source backed by a DataFrame with one row per file: ``file_id`` and ``content``."""

    def __init__(self, files: DataFrame) -> None:
        self._files = files

    def records(self, columns: Sequence[str], numbered: bool = False) -> DataFrame:
        """Return ``file_id`` and ``columns`` as strings; ``numbered`` adds a 1-based ``record_no`` per file."""
        content = strip_trailing_cr(col("content"))
        text = when(
            content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))
        ).otherwise(content)
        header = split_record(regexp_extract("text", RECORD, 0))
        positions = array(
            *[array_position("header", name).cast("int") - 1 for name in columns]
        )
        raw_records = (
            self._files.select("file_id", text.alias("text"))
            .withColumn("header", header)
            .select("file_id", "text", positions.alias("positions"))
            .select(
                "*",
                posexplode(regexp_extract_all("text", lit(RECORD), 0)).alias(
                    "record_no", "record"
                ),
            )
        )
        records = raw_records.where("record_no > 0").withColumn(
            "fields", split_record(col("record"))
        )
        metadata_exprs = {"file_id": "file_id"} | (
            {"record_no": "bigint(record_no)"} if numbered else {}
        )
        return records.selectExpr(
            *metadata_exprs.values(), *select_field_exprs(len(columns))
        ).toDF(*metadata_exprs, *columns)
