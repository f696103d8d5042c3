"""Score text quality with a naive Bayes support vector machine (NBSVM; Wang and Manning, 2012).

A text is represented as a set of hashed n-grams. Each feature is scaled by its log-count ratio between
good and bad texts, and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al.,
2008). Training uses all labelled rows: they are hash-partitioned into shards of bounded size, each shard
is fitted in its own task, and the coefficients are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, lit, pmod, xxhash64

from riskledger.llm.arrays import combine_hashes, sum_segments
from riskledger.llm.documents import DOC_KEY_COLUMNS, key_columns, utf8_text
from riskledger.llm.frames import count_by_index, sum_by_index
from riskledger.llm.words import Words, bytes_matching, iter_text_slices
from riskledger.operators.skew import join_lookup
from riskledger.settings import SEED
from riskledger.workspace import scratch_tables, stage

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
# Target number of n-grams per shard, which uses about 100 MB of memory during fitting.
NGRAMS_PER_SHARD = 4_000_000
# Fixed memory overhead per row, measured in n-grams, even for an empty text.
ROW_OVERHEAD = 100
SVM_COST = 1.0
MAX_EPOCHS = 30
TOLERANCE = 0.05
# A text exactly on the positive margin scores about 0.95.
SCORE_SLOPE = 3.0

# A word shape keeps symbols and collapses each run of lowercase letters, uppercase letters or digits to one placeholder.
SHAPE_PATTERNS = {b"a": rb"[a-z\x80-\xFF]", b"A": rb"[A-Z]", b"0": rb"[0-9]"}
SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    b"".join(map(bytes_matching, SHAPE_PATTERNS.values())),
    b"".join(
        placeholder * len(bytes_matching(pattern))
        for placeholder, pattern in SHAPE_PATTERNS.items()
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model: a log-count ratio and weight per n-gram bucket, plus a bias term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        cost: float = SVM_COST,
        ngrams_per_shard: int = NGRAMS_PER_SHARD,
    ) -> QualityModel:
        """Fit a model on the full text of every document whose ``label_col`` in ``labels`` is 0 or 1.

        Null ids, other labels and ids with conflicting labels are ignored, and rows are deduplicated.
        Without examples every text scores 0.5. The model doesn't depend on how the input is partitioned.
        """
        with scratch_tables(docs.sparkSession):
            return _fit(
                _build_training_examples(docs, labels, label_col),
                cost,
                ngrams_per_shard,
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a ``score`` column from 0 to 1, where 0.5 or more indicates a good text.

        Only ``text`` is read, in full; a null or empty text is scored by the bias alone. Duplicate rows, null
        ids and other columns pass through, and empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights, self.bias)
        )

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            ratios, weights, bias = broadcast_model.value
            margins = np.full(len(texts), bias)
            for chunk in iter_text_slices(texts):
                ngrams, offsets = extract_ngram_buckets(texts[chunk])
                features = ratios[ngrams]
                norms = np.sqrt(sum_segments(features * features, offsets))
                margins[chunk] += sum_segments(
                    features * weights[ngrams], offsets
                ) / np.where(norms > 0, norms, 1)
            return pa.array((1 + np.tanh(SCORE_SLOPE * margins / 2)) / 2)

        # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it for every expression that reads the score.
        return docs.withColumn("score", score.asNondeterministic()(utf8_text()))


def extract_ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hash buckets of each text as a flat array, with per-text offsets.

    Features are word n-grams of length 1-2 and word-shape n-grams of length 1-3.
    """
    words = Words.split(texts)
    text_indices, packed_keys = words.owners, []
    for salt, (token_hashes, max_order) in enumerate(
        [
            (words.hashes(), 2),
            (words.squeezed(SHAPE_TRANSLATION_TABLE, b"aA0").hashes(), 3),
        ]
    ):
        hashes = np.full(len(token_hashes), salt, np.uint64)
        for offset in range(max_order):
            hashes = combine_hashes(
                hashes[: len(token_hashes[offset:])], token_hashes[offset:]
            )
            within_text = text_indices[: len(hashes)] == text_indices[offset:]
            buckets = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            packed_keys.append(
                (text_indices[offset:] << FEATURE_BITS | buckets)[within_text]
            )
    sorted_keys = np.sort(np.concatenate(packed_keys))
    unique_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) != 0]
    return unique_keys % NUM_FEATURES, np.searchsorted(
        unique_keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )


def dual_coordinate_descent(
    rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + cost x hinge loss``; return the weights followed by the bias.

    Each row lists an example's buckets. Its feature vector is their L2-normalised ratios plus a constant 1.
    """
    vectors = [
        (ratios[row] / (np.linalg.norm(ratios[row]) or 1)).astype(np.float32)
        for row in rows
    ]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(SEED)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            row, vector, sign, dual = rows[i], vectors[i], signs[i], duals[i]
            gradient = sign * (weights[row] @ vector + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_violation = max(max_violation, abs(gradient))
            duals[i] = min(max(dual - gradient / (vector @ vector + 1), 0.0), cost)
            step = sign * (duals[i] - dual)
            weights[row] += step * vector
            bias += step
        if max_violation < TOLERANCE:
            break
    return np.append(weights, bias)


def _fit(examples: DataFrame, cost: float, ngrams_per_shard: int) -> QualityModel:
    def iter_label_feature_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for ngrams, label in zip(
            batch["ngrams"], batch["label"].to_pylist(), strict=True
        ):
            yield np.frombuffer(ngrams.as_py(), "<u4") + label * NUM_FEATURES

    counts = count_by_index(
        examples.select("ngrams", "label"), iter_label_feature_indices, 2 * NUM_FEATURES
    ).reshape(2, NUM_FEATURES)
    ratios = _log_count_ratios(counts)
    broadcast_ratios = examples.sparkSession.sparkContext.broadcast(ratios)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
        rows = [np.frombuffer(ngrams, "<u4") for ngrams in shard["ngrams"].to_pylist()]
        coefficients = dual_coordinate_descent(
            rows, 2.0 * shard["label"].to_numpy() - 1, broadcast_ratios.value, cost
        )
        # Weight the coefficients by shard size; the last element accumulates the total weight.
        weighted = np.append(coefficients, 1.0) * len(rows)
        return pa.table(
            {"cell": np.flatnonzero(weighted), "amount": weighted[weighted != 0]}
        )

    total_size = examples.agg(F.sum(col("ngram_count") + ROW_OVERHEAD)).first()[0] or 1
    shard_id = pmod(
        xxhash64(*DOC_KEY_COLUMNS), lit(math.ceil(total_size / ngrams_per_shard))
    )
    shard_coefficients = (
        examples.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(fit_shard, "cell long, amount double")
    )
    weighted_sums = sum_by_index(shard_coefficients, NUM_FEATURES + 2)
    mean = weighted_sums[:-1] / max(weighted_sums[-1], 1.0)
    return QualityModel(ratios, mean[:-1], float(mean[-1]))


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log-count ratios. Pseudo-counts scale with class totals, so unseen n-grams are neutral."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + totals / totals.min()
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log(positive_probs / negative_probs)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Stage the key, ``label`` and packed ``ngrams`` of each distinct labelled document."""

    @arrow_udf("binary")
    def pack_ngrams(texts: pa.Array) -> pa.Array:
        ngram_chunks = (
            extract_ngram_buckets(texts[chunk]) for chunk in iter_text_slices(texts)
        )
        return pa.array(
            [
                row.tobytes()
                for ngrams, offsets in ngram_chunks
                for row in np.split(ngrams.astype("<u4"), offsets[1:-1])
            ]
        )

    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    consistent_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = consistent_labels.where("label = highest").drop("highest")
    texts = docs.select("doc_id", *key_columns(), utf8_text().alias("text"))
    labelled = (
        join_lookup(texts, consistent_labels, "doc_id", valid_labels.count())
        .drop("doc_id")
        .distinct()
    )
    examples = labelled.select(
        *DOC_KEY_COLUMNS,
        "label",
        pack_ngrams.asNondeterministic()("text").alias("ngrams"),
    )
    return stage(
        examples.withColumn("ngram_count", length("ngrams") / 4), "quality-examples"
    )
