"""Detect benchmark contamination in a training corpus using its positional index."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
)

from riskledger.llm.documents import (
    DOC_KEY_COLUMNS,
    filter_by_keep_flags,
    text_or_empty,
)
from riskledger.llm.frames import bind_once
from riskledger.llm.positional_index import PositionalIndex
from riskledger.operators.skew import join_lookup
from riskledger.workspace import scratch_tables, stage

WINDOW_WORDS = 10
SLACK = 2
# Matches the index's tokenization: after lowercasing A-Z, words are delimited by non-alphanumeric ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ROW_KEY_COLUMNS = ("segment", "place")


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = SLACK,
) -> DataFrame:
    """Return the spans of indexed documents that match n-grams from a benchmark (``item_id``, ``text``).

    Each n-gram is ``window_words`` consecutive words of an item. A shorter item yields one n-gram, and an item
    with null text or no words yields none. The output is that of `PositionalIndex.search`, with ``item_id`` added.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    numbered_df = benchmark.select(
        "item_id",
        lowercased.alias("text"),
        monotonically_increasing_id().alias("source_no"),
    )
    items = stage(numbered_df, "benchmark-items")

    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return when(
            size(words) > 0,
            transform(starts, lambda start: F.slice(words, start, window_words)),
        )

    terms = explode(
        bind_once(regexp_extract_all("text", lit(WORD_PATTERN), 0), build_ngrams)
    )
    matches = stage(
        index.search(items.select("source_no", terms.alias("terms")), slack),
        "benchmark-matches",
    )
    return join_lookup(
        matches, items.select("source_no", "item_id"), "source_no", items.count()
    ).drop("source_no")


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = SLACK,
) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark.

    Return one row per input row with ``doc_id``, the document key, ``n_words``, ``n_hit`` (words covered by
    exact matches), ``contaminated``, ``item_ids`` (items with an exact match) and ``near_item_ids`` (items
    that match only with words displaced by up to ``slack`` positions).

    Null text has no words, and long texts are searched in full. Rows with null or duplicate ids are reported
    separately. Duplicate items count once; an item with a null id contributes to ``n_hit`` but isn't listed.
    Other columns are ignored. An empty corpus produces empty output, and an empty benchmark flags no documents.
    """
    with scratch_tables(docs.sparkSession) as persist:
        index = PositionalIndex.build(docs)
        return persist(
            summarise_matches(
                index, find_benchmark_matches(index, benchmark, window_words, slack)
            ),
            "contamination",
        )


def summarise_matches(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Build the `measure_contamination` report from a materialised index and its `find_benchmark_matches` output."""
    is_exact = col("exact")
    preceding_rows = (
        Window.partitionBy(*ROW_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_new_word = greatest(
        "start", F.max(when(is_exact, col("end"))).over(preceding_rows)
    )
    coverage_df = matches.withColumn(
        "new_words", when(is_exact, greatest(col("end") - first_new_word, lit(0)))
    )
    hits = coverage_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sum("new_words").alias("n_hit"),
        collect_set(when(is_exact, col("item_id"))).alias("exact_ids"),
        collect_set("item_id").alias("all_ids"),
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(hits, list(ROW_KEY_COLUMNS), "left")
        .select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "n_words",
            n_hit.alias("n_hit"),
            (n_hit > 0).alias("contaminated"),
            coalesce(sort_array("exact_ids"), array()).alias("item_ids"),
            coalesce(sort_array(array_except("all_ids", "exact_ids")), array()).alias(
                "near_item_ids"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain an exact match of any benchmark n-gram, preserving all columns."""
    report = measure_contamination(docs, benchmark, window_words, slack=0)
    return filter_by_keep_flags(
        docs, report.where("contaminated").withColumn("kept", lit(False))
    )
