"""Test substring deduplication against a brute-force count of every word window."""

from __future__ import annotations

from collections import Counter

import pytest

from riskledger.llm import queries, queries_sql
from riskledger.llm.substring_dedup import (
    remove_repeated_passages,
    iter_repeated_windows,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
    split_words,
)

DUPLICATE_SPAN_ROWS = [
    (1, f"{generate_text(1, 50)} {generate_text(0, 35)} {generate_text(2, 50)}"),
    (2, generate_text(0, 35).replace(" ", "\n\t")),
    (3, f"{generate_text(3, 34)} x {generate_text(3, 34)} y"),
    (4, f"{generate_text(4, 40)} x {generate_text(4, 40)}"),
    (5, "a " * 36),
    (6, "b " * 35),
]
SMALL_VOCABULARY_ROWS = [
    (doc_id, generate_text(doc_id, 3 * doc_id, vocabulary=2)) for doc_id in range(25)
]


def expected_removals(rows, width):
    tokenised_docs = [split_words(text) for _, text in rows]
    window_counts = Counter(
        tuple(words[pos : pos + width])
        for words in tokenised_docs
        for pos in range(len(words) - width + 1)
    )
    for (doc_id, _), words in zip(rows, tokenised_docs):
        starts = [
            pos
            for pos in range(len(words) - width + 1)
            if window_counts[tuple(words[pos : pos + width])] > 1
        ]
        removed = {pos + offset for pos in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


@pytest.mark.parametrize(
    ("rows", "width", "seed_words"),
    [
        ([*EDGE_CASE_DOCUMENTS, *DUPLICATE_SPAN_ROWS], 35, 8),
        (SMALL_VOCABULARY_ROWS, 13, 2),
        (DUPLICATE_SPAN_ROWS, 1, 8),
        ([], 35, 8),
    ],
    ids=["odd rows", "few distinct words", "single words", "empty table"],
)
def test_removes_repeated_passages(spark, rows, width, seed_words):
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), width, seed_words
    )
    assert collect_multiset(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == Counter(expected_removals(rows, width))


@pytest.mark.usefixtures("as_at_scale")
def test_window_length_doubles_until_no_candidates_remain(spark):
    rows = [
        (1, f"x {generate_text(0, 20)} y {generate_text(1, 9)}"),
        (2, f"{generate_text(1, 9)} z {generate_text(0, 20)}"),
        (3, generate_text(3, 99)),
    ]
    spans_by_length = {
        length: {
            row.doc_no: [tuple(span) for span in row.starts]
            for row in repeats_df.collect()
        }
        for length, repeats_df in iter_repeated_windows(
            documents(spark, rows), window_words=8
        )
    }
    assert spans_by_length == {
        8: {1: [(1, 14), (22, 24)], 2: [(0, 2), (10, 23)]},
        16: {1: [(1, 6)], 2: [(10, 15)]},
        32: {},
    }


def test_report_matches_reference_sql(spark, small_tables):
    expected = run_sql(queries_sql.REPEATED_PASSAGE_REMOVAL, small_tables)
    assert_same_rows(queries.repeated_passage_removal(spark, small_tables), expected)
