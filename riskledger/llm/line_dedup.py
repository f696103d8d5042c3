"""Deduplicate runs of lines, such as menus, licences and quoted email, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lag,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from riskledger.llm.documents import (
    DOC_KEY_COLUMNS,
    left_join_as_struct,
    key_columns,
    text_or_empty,
)
from riskledger.llm.frames import bind_once
from riskledger.llm.suffix_array import SuffixArray
from riskledger.workspace import release_shuffle_files, scratch_tables, stage

RUNS_SCHEMA = "array<struct<first: int, end: int>>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove every run found by `find_repeated_runs` that contains any text, however short.

    Empty lines are paragraph separators, so they are removed only as part of such a run. To preserve
    short runs, raise the ``min_lines`` and ``min_chars`` thresholds; a run must meet both to be removed.

    Line feeds separate lines and aren't counted as characters. Every row is returned with ``n_lines``,
    ``n_removed``, ``removed_runs`` and ``kept_text``, overwriting columns of those names. A null text counts
    as one empty line. Long texts are searched in full. Null ids sort last, and ties on id are broken by
    the text hash. Rows with the same id and text are duplicates of one document and get the same result.
    Empty input produces empty output.
    """
    sorted_runs = sort_array(collect_list(struct("first", "end")))
    docs_with_runs, struct_name = left_join_as_struct(
        docs,
        find_repeated_runs(docs)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_runs.alias("runs")),
    )

    def deduplicate_lines(lines: Column) -> Column:
        def meets_thresholds(run: Column) -> Column:
            char_count = length(
                array_join(_slice_lines(lines, run["first"], run["end"]), "")
            )
            return (run["end"] - run["first"] >= min_lines) & (char_count >= min_chars)

        def remove_runs(runs: Column) -> Column:
            starts = array_prepend(runs["end"], 0)
            ends = array_append(runs["first"], size(lines))
            retained_lines = flatten(
                zip_with(
                    starts, ends, lambda start, end: _slice_lines(lines, start, end)
                )
            )
            return struct(
                size(lines).cast("long").alias("n_lines"),
                runs.alias("runs"),
                retained_lines.alias("kept"),
            )

        return bind_once(
            F.filter(
                coalesce(col(struct_name)["runs"], array().cast(RUNS_SCHEMA)),
                meets_thresholds,
            ),
            remove_runs,
        )

    result = col(struct_name)
    columns = {
        "n_lines": result["n_lines"],
        "n_removed": result["n_lines"] - size(result["kept"]),
        "removed_runs": result["runs"],
        "kept_text": array_join(result["kept"], "\n"),
    }
    return (
        docs_with_runs.withColumn(
            struct_name, bind_once(_split_lines(), deduplicate_lines)
        )
        .withColumns(columns)
        .drop(struct_name)
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find the maximal runs of lines that also start earlier in the corpus, including in the same document.

    Each row has the document key and the run's line range from ``first`` to ``end`` (exclusive). Runs may
    overlap, but none is contained in another. Lines are compared by 128-bit hashes.
    """

    def hash_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low"))

    with scratch_tables(docs.sparkSession) as stage_result:
        sequences = stage(
            docs.select(
                *key_columns(), transform(_split_lines(), hash_line).alias("ids")
            ).distinct(),
            "lines",
        )
        line_hashes = sequences.select(
            *DOC_KEY_COLUMNS, posexplode("ids").alias("position", "id")
        ).select(*DOC_KEY_COLUMNS, "position", "id.*")
        factors = SuffixArray.build(line_hashes).longest_previous_factors()

        runs = factors.selectExpr(
            *DOC_KEY_COLUMNS, "position AS first", "position + length AS end"
        )
        previous_end = lag("end", default=0).over(
            Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("first")
        )
        maximal_runs = stage_result(
            runs.withColumn("reached", previous_end)
            .where("end > reached")
            .drop("reached"),
            "line-runs",
        )
    release_shuffle_files(docs.sparkSession)
    return maximal_runs


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, greatest(end - start, lit(0)))
