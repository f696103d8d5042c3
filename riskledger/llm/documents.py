"""Document keys and helpers for joining per-document results back to a corpus.

Ids may be null or duplicated, so operators identify documents by a composite *key*: the id and a
hash of the text. Keys sort by id, with nulls last. Rows with the same id and text hash share a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from riskledger.llm.frames import with_group_aggregates
from riskledger.operators.skew import broadcast_if_small
from riskledger.workspace import stage

DOC_KEY_COLUMNS = ("doc_no", "text_hash")
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column, treating null as an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def utf8_text() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def key_columns() -> list[Column]:
    """Return the two columns that form the document key."""
    return [
        expr.alias(name)
        for name, expr in zip(DOC_KEY_COLUMNS, _key_parts(), strict=True)
    ]


def unique_row_id() -> Column:
    """Return an id that is unique even across identical rows. It is stable only after materialisation."""
    return monotonically_increasing_id().alias("row_no")


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold_index``; true for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold_index, lit(True))


def left_join_as_struct(
    docs: DataFrame, results_df: DataFrame, row_count: int | None = None
) -> tuple[DataFrame, str]:
    """Left-join ``results_df`` (at most one row per key) onto ``docs`` as a uniquely named struct column.

    Return the joined DataFrame and the struct column's name. Pass ``row_count`` for a narrow ``results_df``
    so that it is broadcast when small, which avoids shuffling the text.
    """
    existing_names = {name.lower() for name in docs.columns}
    name = next(
        name
        for suffix in count()
        if (name := f"finding_{suffix}") not in existing_names
    )
    lookup_df = results_df.select(struct("*").alias(name))
    if row_count is not None:
        lookup_df = broadcast_if_small(lookup_df, row_count)
    join_condition = [
        expr == col(name)[field]
        for field, expr in zip(DOC_KEY_COLUMNS, _key_parts(), strict=True)
    ]
    return docs.join(lookup_df, join_condition, "left"), name


def select_canonical_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Mark the row with the smallest key in each group as canonical.

    ``df`` must be materialised and have document keys and row ids. Add ``keep_id`` (the canonical
    row's ``doc_id``), ``group_size`` and ``kept`` (true for exactly one row per group).
    """
    agg_exprs = [
        F.min(struct(*DOC_KEY_COLUMNS, "row_no", "doc_id")).alias("keeper"),
        F.count("*").alias("group_size"),
    ]
    output_cols = {
        "keep_id": col("keeper.doc_id"),
        "kept": col("row_no") == col("keeper.row_no"),
    }
    return (
        with_group_aggregates(df, group_cols, agg_exprs, ["row_no"])
        .withColumns(output_cols)
        .drop("keeper")
    )


def filter_by_keep_flags(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``flags_df``, which has a document key and a ``kept`` flag per row.

    All columns pass through unchanged. If rows sharing a key have conflicting flags, one of them is kept.
    """
    flags_by_key = flags_df.groupBy(*DOC_KEY_COLUMNS).agg(
        bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays")
    )
    drop_keys = stage(flags_by_key.where(~col("all_stay")), "losses")
    drop_key_count, conflict_count = drop_keys.agg(
        F.count("*"), count_if("one_stays")
    ).first()
    joined_df, flags_col = left_join_as_struct(docs, drop_keys, drop_key_count)
    filtered_df = joined_df.where(col(flags_col).isNull())
    if conflict_count:
        filtered_df = filtered_df.union(
            joined_df.where(col(flags_col)["one_stays"]).dropDuplicates([flags_col])
        )
    return filtered_df.drop(flags_col)


def _key_parts() -> tuple[Column, Column]:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)), xxhash64(
        text_or_empty()
    )
