"""Test the class-based language model against a per-token reference calculation, and test its word clustering."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskledger.llm import queries
from riskledger.llm.documents import utf8_text
from riskledger.llm.language_model import (
    score_documents,
    estimate_transition_probabilities,
)
from riskledger.llm.word_classes import (
    END,
    FIRST_LEARNED,
    RARE,
    build_lexicon,
    run_exchange_clustering,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    fold_case,
    read_documents,
    split_words,
)

WORD_CLASSES = [
    ["the", "a"],
    [f"noun{i}" for i in range(12)],
    [f"verb{i}" for i in range(12)],
]


def generate_sentences(count):
    rng = random.Random(count)
    return [
        (doc_id, " ".join(rng.choice(words) for words in WORD_CLASSES * 6))
        for doc_id in range(count)
    ]


def tokenise(text):
    return [*split_words(fold_case(text)), None]


def assert_unigram_columns(actual, rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenise(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenise(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id or 0,
                is_training(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    np.testing.assert_allclose(
        sorted((row[0] or 0, *row[1:6]) for row in actual), sorted(expected), rtol=1e-9
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_text(
    spark, medium_tables
):
    report = (
        queries.class_model_scores(spark, medium_tables)
        .withColumn("held_out", ~col("held_out"))
        .collect()
    )
    assert_unigram_columns(
        report,
        read_documents(spark, medium_tables),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2,
    )
    held_out = [row for row in report if not row[1]]
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize(
    "limit", [908, -9999], ids=["some training rows", "no training rows"]
)
def test_edge_case_rows(spark, limit):
    scored = score_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), col("doc_id") < limit, broadcast_words=20
    ).collect()
    assert_unigram_columns(
        scored,
        EDGE_CASE_DOCUMENTS,
        lambda doc_id: doc_id is not None and doc_id < limit,
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored)


def test_empty_table(spark):
    assert score_documents(documents(spark, []), lit(True)).collect() == []


@pytest.mark.usefixtures("as_at_scale")
def test_non_core_words_get_correct_class_and_scores_match_reference(spark):
    train_rows = generate_sentences(60)
    test_rows = [
        (100, "the noun1 verb2"),
        (101, "verb2 noun1 the"),
        (102, "the unheard verb2"),
    ]
    lexicon = build_lexicon(
        documents(spark, train_rows).select(utf8_text().alias("text")), 5, core_words=16
    ).collect()
    word_to_class = {bytes(row.word).decode(): row.word_class for row in lexicon}
    word_counts = Counter({bytes(row.word).decode(): row["count"] for row in lexicon})
    assert sorted(
        tuple({word_to_class[word] for word in words}) for words in WORD_CLASSES
    ) == [(2,), (3,), (4,)]

    def get_class_trigrams(text):
        classes = [
            END,
            END,
            *(word_to_class.get(word, RARE) for word in text.split()),
            END,
        ]
        return list(zip(classes, classes[1:], classes[2:]))

    def compute_emission_prob(word):
        members = [
            other
            for other in word_to_class
            if word_to_class[other] == word_to_class.get(word, RARE)
        ]
        return (word_counts[word] + 1) / (
            sum(word_counts[other] + 1 for other in members)
            + (word not in word_to_class)
        )

    counts = np.zeros((5, 5, 5))
    np.add.at(
        counts,
        tuple(
            np.array(
                [
                    trigram
                    for _, text in train_rows
                    for trigram in get_class_trigrams(text)
                ]
            ).T
        ),
        1,
    )
    transition_probs = estimate_transition_probabilities(counts)
    np.testing.assert_allclose(transition_probs.sum(axis=-1), 1)
    expected = [
        np.log10(
            [
                *map(transition_probs.__getitem__, get_class_trigrams(text)),
                *map(compute_emission_prob, text.split()),
            ]
        ).sum()
        for _, text in test_rows
    ]
    scored = score_documents(
        documents(spark, train_rows + test_rows, 5),
        col("doc_id") < 100,
        3,
        5,
        16,
        broadcast_words=9,
    )
    assert [
        row.score for row in scored.where("NOT training").orderBy("doc_id").collect()
    ] == pytest.approx(expected)
    assert expected[0] > max(expected[1:])


def test_exchange_clustering_converges_to_local_optimum():
    word_ids = np.random.default_rng(3).zipf(1.3, 3_000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)

    def log_likelihood(classes):
        counts = np.eye(6)[classes].T @ bigrams @ np.eye(6)[classes]
        nonzero_counts = counts[counts > 0]
        class_totals = counts.sum(axis=1)[counts.sum(axis=1) > 0]
        return nonzero_counts @ np.log(nonzero_counts) - 2 * class_totals @ np.log(
            class_totals
        )

    classes = run_exchange_clustering(bigrams, 6)
    assert log_likelihood(classes) > log_likelihood(
        run_exchange_clustering(bigrams, 6, max_sweeps=0)
    )
    candidates = [
        np.where(np.arange(14) == word, target, classes)
        for word in range(12)
        for target in range(FIRST_LEARNED, 6)
    ]
    assert max(map(log_likelihood, candidates)) <= log_likelihood(classes) + 1e-6
