"""Test the corpus pipeline on a small corpus seeded with one kind of bad row per filter stage."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, when

import corpus_pipeline
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.tables import read_table, table_path
from riskledger.workspace import stage
from tests.llm.corpora import collect_multiset, documents, generate_text

CLEAN_ROWS = [
    (1, generate_text(1, 3_000)),
    (2, generate_text(2, 80)),
    (None, generate_text(3, 80)),
    (4, generate_text(4, 200_000)),
    (4, "w1"),
]
BAD_ROWS_BY_STAGE = {
    "language_id": [(10, None), (11, ""), (12, "12 34 %")],
    "exact_dedup": [(20, generate_text(2, 80).replace(" ", " \n")), CLEAN_ROWS[1]],
    "simhash_near_dedup": [(30, generate_text(1, 3_000) + " more")],
    "decontamination": [
        (40, f"{generate_text(40, 50)} {generate_text(0, 10).upper()}")
    ],
}
ROWS = CLEAN_ROWS + [row for rows in BAD_ROWS_BY_STAGE.values() for row in rows]


def write_tables(spark, data_dir, rows):
    labels = {
        "lang": when(col("doc_id") != 2, "en"),
        "source": when(col("doc_id") > 1, "feed"),
    }
    documents(spark, rows).withColumns(labels).write.parquet(
        table_path(data_dir, "documents")
    )
    create_small_dataframe(
        spark, [(1, generate_text(0, 30))], "item_id long, text string"
    ).write.parquet(table_path(data_dir, "benchmark"))


def test_each_filter_stage_drops_only_its_bad_rows(spark, tmp_path):
    write_tables(spark, str(tmp_path), ROWS)
    docs = read_table(spark, str(tmp_path), "documents")
    expected = Counter(ROWS)
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        filtered = stage(transform(spark, docs, str(tmp_path)), stage_name)
        expected -= Counter(BAD_ROWS_BY_STAGE[stage_name])
        assert filtered.dtypes == docs.dtypes
        assert collect_multiset(filtered, "doc_id", "text") == expected, stage_name
        docs = filtered
    tokenized = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert collect_multiset(tokenized, "doc_id", "round_trips") == Counter(
        (doc_id, True) for doc_id, _ in CLEAN_ROWS
    )


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_end_to_end_on_stored_corpus(spark, small_tables):
    tokenized = corpus_pipeline.run(spark, small_tables).collect()
    assert (
        0.7 < len(tokenized) / read_table(spark, small_tables, "documents").count() < 1
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )
