"""Test decontamination against a brute-force n-gram matching reference."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from riskledger.llm import queries
from riskledger.llm.decontamination import (
    WORD_PATTERN,
    measure_contamination,
    drop_contaminated,
)
from riskledger.llm.positional_index import (
    SEGMENT_BYTES,
    PositionalIndex,
    _build_inverted_index,
)
from riskledger.small_tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    fold_case,
    generate_text,
    sha256,
    read_documents,
)

QUESTION = "What is the sum of the first ten odd numbers, and why?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, "odd numbers"),
    (8, None),
    (7, "?!"),
    (None, "One"),
    (6, "日本語"),
]
CONTAMINATED_ROWS = [
    (1, f"Q: {QUESTION.upper()} A: 100"),
    (2, "what is the sum of the first ten odd"),
    (3, "numbers and why"),
]


def create_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def expected_hits(rows, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = re.findall(WORD_PATTERN, fold_case(text))
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + width])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, fold_case(text))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([*EDGE_CASE_DOCUMENTS, *CONTAMINATED_ROWS], BENCHMARK_ITEMS),
        ([], BENCHMARK_ITEMS),
        (CONTAMINATED_ROWS, []),
    ],
    ids=["odd rows", "empty corpus", "empty benchmark"],
)
def test_hits_match_reference(spark, rows, items):
    report = measure_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_multiset(
        report, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == Counter(expected_hits(rows, items))


@pytest.mark.usefixtures("as_at_scale")
def test_hits_match_reference_with_high_frequency_terms(spark):
    rows = [(i, generate_text(i, i, vocabulary=3)) for i in range(60)]
    items = [(i, generate_text(100 + i, 3 + i, vocabulary=3)) for i in range(8)]
    report = measure_contamination(
        documents(spark, rows), create_benchmark_df(spark, items), window_words=5
    )
    expected = Counter(expected_hits(rows, items, width=5))
    assert (
        collect_multiset(
            report, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_report_matches_reference(spark, medium_tables):
    hits = expected_hits(
        read_documents(spark, medium_tables),
        read_documents(spark, medium_tables, "benchmark", "item_id"),
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, ids, is_contaminated in hits
    )
    assert any(row[-1] for row in expected)
    assert (
        collect_multiset(
            queries.benchmark_contamination(spark, medium_tables).drop("n_near_items"),
            "*",
        )
        == expected
    )


def test_words_shifted_within_slack_are_near_matches(spark):
    rows = [(1, "a b c d"), (2, "a b x c d"), (3, "a c b d"), (4, "a b x x x x x c d")]
    report = measure_contamination(
        documents(spark, rows), create_benchmark_df(spark, [(7, "a b c d")]), slack=2
    )
    expected = [(1, (7,), ()), (2, (), (7,)), (3, (), (7,)), (4, (), ())]
    assert collect_multiset(report, "doc_id", "item_ids", "near_item_ids") == Counter(
        expected
    )


def test_persisted_multi_segment_index_is_searched_in_blocks(spark, tmp_path):
    rows = [(i, f"x{i} a b x{i + 1}") for i in range(30)]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=40
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases = create_small_dataframe(
        spark,
        [(n, ["b", f"x{n}"]) for n in range(20)],
        "source_no long, terms array<string>",
    )
    matches = index.search(phrases, phrases_per_block=6).join(
        index.documents(), ["segment", "place"]
    )
    assert collect_multiset(matches, "doc_id", "source_no", "start", "end") == Counter(
        (n - 1, n, 2, 4) for n in range(1, 20)
    )


def test_peak_memory_is_bounded_when_indexing_full_segment():
    text = generate_text(1, 1_000).encode()
    ids = pa.array(range(SEGMENT_BYTES // len(text)))
    batch = pa.record_batch(
        {"doc_id": ids, "doc_no": ids, "text_hash": ids, "text": [text] * len(ids)}
    )
    tracemalloc.start()
    try:
        postings, doc_metadata = _build_inverted_index(0, batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    frequencies = dict(
        zip(postings["term"].to_pylist(), postings["frequency"].to_pylist())
    )
    assert frequencies == {
        term: count * len(ids) for term, count in Counter(text.split()).items()
    }
    assert [
        document["n_words"] for document in doc_metadata["documents"][0].as_py()
    ] == [1_000] * len(ids)
    assert peak_bytes < 5 * SEGMENT_BYTES


def test_segment_without_terms_still_lists_its_documents(spark):
    index = PositionalIndex.build(
        documents(spark, [(1, None), (2, "?!")], partitions=1)
    )
    assert collect_multiset(index.documents(), "doc_id", "n_words") == Counter(
        [(1, 0), (2, 0)]
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        *CONTAMINATED_ROWS,
        CONTAMINATED_ROWS[0],
        CONTAMINATED_ROWS[1],
        (None, QUESTION),
        (None, None),
    ]
    docs = documents(spark, rows)
    filtered = drop_contaminated(docs, create_benchmark_df(spark, [(1, QUESTION)]))
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "text") == Counter(
        [CONTAMINATED_ROWS[1], CONTAMINATED_ROWS[1], CONTAMINATED_ROWS[2], (None, None)]
    )
