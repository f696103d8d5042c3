"""Test exact deduplication against a reference that groups directly by normalised text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskledger.llm import queries, queries_sql
from riskledger.llm.documents import select_canonical_rows
from riskledger.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    min_doc_id,
    generate_text,
    sha256,
)

NEAR_DUPLICATE_ROWS = [
    *[
        (5, "a b  c"),
        (3, "a\tb \r\n c"),
        (4, "a b c "),
        (6, " a b c"),
        (7, "A b c"),
        (8, "c b a"),
        (9, "a b c"),
    ],
    *[(100 + i, generate_text(i % 15, 30, vocabulary=4)) for i in range(60)],
]


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise_whitespace(text)].append(doc_id)
    return Counter(
        (
            doc_id,
            min_doc_id(ids),
            len(ids),
            i == ids.index(min_doc_id(ids)),
            sha256(text),
        )
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("rows", "options"),
    [
        ([*EDGE_CASE_DOCUMENTS, *NEAR_DUPLICATE_ROWS], {}),
        (NEAR_DUPLICATE_ROWS, {"chunk_words": 3, "digest_bits": 2}),
        ([], {}),
    ],
    ids=["odd rows", "colliding digests", "empty table"],
)
def test_duplicate_groups_match_reference(spark, rows, options):
    result = find_exact_duplicates(documents(spark, rows), **options)
    assert collect_multiset(
        result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == expected_groups(rows)


@pytest.mark.usefixtures("as_at_scale")
def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *NEAR_DUPLICATE_ROWS]
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    actual = collect_multiset(deduplicated, "doc_id", "text")
    assert deduplicated.columns == docs.columns
    assert actual <= Counter(rows)
    expected = Counter(
        (doc_id, digest)
        for doc_id, _, _, is_canonical, digest in expected_groups(rows)
        if is_canonical
    )
    assert (
        Counter(
            (doc_id, sha256(normalise_whitespace(text)))
            for doc_id, text in actual.elements()
        )
        == expected
    )


def test_chunks_are_size_bounded_lossless_and_stable_under_insertion(spark):
    texts = [
        generate_text(1, 5_000),
        "inserted " + generate_text(1, 5_000),
        "é" * MAX_CHUNK_BYTES,
        "",
    ]
    chunked = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(split_content_defined_chunks(col("text"), 50))
    )
    chunks = [[bytes(chunk) for chunk in row[0]] for row in chunked.collect()]
    assert [b"".join(doc_chunks).decode() for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 50 and len(set(chunks[1]) - set(chunks[0])) <= 2
    assert max(map(len, chunks[2])) == MAX_CHUNK_BYTES


def test_report_matches_reference_sql(spark, medium_tables):
    assert_same_rows(
        queries.exact_copies(spark, medium_tables),
        run_sql(queries_sql.EXACT_COPIES, medium_tables),
    )


@pytest.mark.usefixtures("as_at_scale")
def test_skewed_group_is_spread_across_partitions(spark):
    exprs = [
        "id AS row_no",
        "id AS doc_id",
        "id AS doc_no",
        "0L AS text_hash",
        "if(id % 3 = 0, -1, id) AS recipe",
    ]
    skewed_group = select_canonical_rows(
        spark.range(30_000).selectExpr(*exprs), ["recipe"]
    ).where("group_size = 10000")
    partition_counts = (
        skewed_group.withColumn("task", spark_partition_id())
        .groupBy("task", "keep_id")
        .count()
        .collect()
    )
    assert {row.keep_id for row in partition_counts} == {0}
    assert max(row["count"] for row in partition_counts) < 3_000
