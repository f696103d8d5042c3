"""Test the quality classifier's held-out accuracy and its solver's convergence to the optimum."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskledger.llm import queries
from riskledger.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    extract_ngram_buckets,
)
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.tables import read_table
from tests.comparison import pairwise_auc
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, medium_tables):
    scores = queries.quality_scores(spark, medium_tables).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert scores.predicted.tolist() == (scores.score >= 0.5).tolist()
    held_out = scores[scores.held_out].merge(
        read_table(spark, medium_tables, "labels").toPandas()
    )
    assert pairwise_auc(held_out.quality, held_out.score) > 0.95
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, medium_tables
):
    docs = read_table(spark, medium_tables, "documents")
    labels = read_table(spark, medium_tables, "labels")
    train_labels = labels.where("doc_id % 4 > 0")
    model_a, model_b = (
        QualityModel.fit(docs.repartition(n), train_labels, ngrams_per_shard=60_000)
        for n in (2, 5)
    )
    np.testing.assert_allclose(model_a.weights, model_b.weights, atol=1e-12)
    held_out = (
        model_a.score(docs).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    )
    assert pairwise_auc(held_out.quality, held_out.score) > 0.95


def test_solver_minimises_hinge_objective():
    rng = np.random.default_rng(1)
    ratios = rng.normal(size=12)
    rows = [np.flatnonzero(rng.random(12) < 0.5) for _ in range(80)]
    labels = np.array([np.sign(ratios[row].sum() + rng.normal()) for row in rows])
    vectors = np.zeros((80, 13))
    for vector, row in zip(vectors, rows):
        vector[row], vector[-1] = ratios[row] / np.linalg.norm(ratios[row]), 1
    vectors *= labels[:, None]

    def objective(weights):
        return weights @ weights / 2 + np.maximum(1 - vectors @ weights, 0).sum()

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - vectors[vectors @ reference_weights < 1].sum(axis=0)
        ) / step
    assert objective(
        dual_coordinate_descent(rows, labels, ratios, cost=1.0)
    ) == pytest.approx(objective(reference_weights), rel=0.01)


def test_ngrams_are_binary_features_and_do_not_cross_document_boundaries():
    texts = [b"Buy now!!", b"", b"so so so so so", b"x"]
    ngrams, offsets = extract_ngram_buckets(pa.array(texts))
    per_text_ngrams = [
        extract_ngram_buckets(pa.array([text]))[0].tolist() for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ngrams, offsets[1:-1])
    ] == per_text_ngrams
    assert list(map(len, per_text_ngrams)) == [6, 0, 5, 2]


def test_edge_case_rows_and_labels(spark):
    rows = [
        (i, generate_text(i, 40).replace(" ", " " if i % 2 else "$$$ "))
        for i in range(40)
    ]
    clean_labels = [(i, i % 2) for i in range(30)]
    edge_case_labels = [
        *clean_labels,
        *clean_labels[:5],
        (None, 1),
        (31, None),
        (32, 7),
        (33, 0),
        (33, 1),
        (777, 1),
    ]
    docs = documents(spark, [*rows, *rows[:3], *EDGE_CASE_DOCUMENTS])
    model = QualityModel.fit(
        docs,
        create_small_dataframe(spark, edge_case_labels, LABEL_SCHEMA).withColumn(
            "text", lit("theirs")
        ),
    )
    baseline_model = QualityModel.fit(
        documents(spark, rows),
        create_small_dataframe(spark, clean_labels, LABEL_SCHEMA),
    )
    np.testing.assert_allclose(model.weights, baseline_model.weights)

    scored = model.score(docs)
    assert collect_multiset(
        scored.where("score BETWEEN 0 AND 1"), "doc_id", "text"
    ) == collect_multiset(docs, "doc_id", "text")
    assert collect_multiset(
        scored.where("doc_id BETWEEN 30 AND 39 AND score >= 0.5"), "doc_id"
    ) == Counter(zip(range(31, 40, 2)))


def test_scores_default_to_one_half_without_training_data(spark):
    model = QualityModel.fit(
        documents(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert collect_multiset(
        model.score(documents(spark, [(1, "text"), (2, None)])), "score"
    ) == Counter({(0.5,): 2})
    assert model.score(documents(spark, [])).collect() == []
