"""Assign every word of a corpus to a class by exchange clustering (Brown et al.; Kneser and Ney).

Words are reassigned one at a time to the class that maximises the likelihood of a class bigram model.
The most frequent (*core*) words define the classes: their corpus-wide bigram counts fit in a
fixed-size matrix, on which exchanges are repeated until convergence. All other words are then
assigned in parallel, using the class counts of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, length, lit, log2, pmod, xxhash64

from riskledger.llm.frames import count_by_index
from riskledger.llm.words import Words, split_batches, iter_text_slices
from riskledger.operators.skew import get_shuffle_partitions
from riskledger.workspace import release_shuffle_files, stage

# End of text has its own class. Words start in the rare class, and out-of-vocabulary words stay there.
END, RARE, FIRST_LEARNED = 0, 1, 2
CLASS_COUNT = 32
CORE_WORDS = 1_000
# Words below this count have too little context to be reassigned from the rare class.
MIN_COUNT = 3
MAX_SWEEPS = 20
# Longer words are never broadcast, which bounds the size of a list of frequent words.
MAX_COMMON_WORD_BYTES = 64
# Per-task sizing: bytes of text pre-aggregated at a time, and words whose neighbour counts are held in memory.
AGGREGATED_BYTES = 6 << 20
WORDS_PER_BUCKET = 20_000
LEXICON_SCHEMA = "word binary, count long, word_class long"


def build_lexicon(
    texts: DataFrame, class_count: int = CLASS_COUNT, core_words: int = CORE_WORDS
) -> DataFrame:
    """Stage each ASCII-lowercased ``word`` of the binary ``text`` column with its ``count`` and ``word_class``."""
    if not FIRST_LEARNED < class_count <= 128:
        raise ValueError(f"class_count must be from {FIRST_LEARNED + 1} to 128")
    spark = texts.sparkSession
    word_counts = stage(_count_words(texts), "word-counts")
    core = get_most_frequent_words(word_counts, core_words)
    core_vocab = core["word"].combine_chunks()

    bigrams = _count_core_bigrams(texts, core_vocab)
    classes = run_exchange_clustering(bigrams, class_count)
    membership = np.eye(class_count)[classes]
    gains = _neighbour_gains(membership.T @ bigrams @ membership)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, neighbours = _sum_neighbours(batches, 2 * class_count)
        count = neighbours.sum(axis=1) // 2
        best = RARE + np.argmax((neighbours @ gains)[:, RARE:].round(9), axis=1)
        yield pa.record_batch(
            {
                "word": words,
                "count": count,
                "word_class": np.where(count < MIN_COUNT, RARE, best),
            }
        )

    bucket_count = max(
        4 * get_shuffle_partitions(spark), word_counts.count() // WORDS_PER_BUCKET
    )
    neighbours = _count_neighbour_classes(texts, core_vocab, classes, class_count)
    non_core = neighbours.withColumn(
        "bucket", pmod(xxhash64("word"), lit(bucket_count))
    ).groupBy("bucket")
    core_lexicon = spark.createDataFrame(
        core.append_column("word_class", pa.array(classes[:-2])), LEXICON_SCHEMA
    )
    lexicon = stage(
        non_core.applyInArrow(assign_classes, LEXICON_SCHEMA).union(core_lexicon),
        "lexicon",
    )
    release_shuffle_files(spark)
    return lexicon


def get_most_frequent_words(vocabulary: DataFrame, top_n: int) -> pa.Table:
    """Collect the ``top_n`` most frequent words within the length limit, breaking ties lexicographically."""
    eligible = vocabulary.where(length("word") <= MAX_COMMON_WORD_BYTES)
    # Derive a count threshold from a log-scale histogram so that most of the vocabulary is never sorted.
    histogram = (
        eligible.groupBy(floor(log2("count")).alias("bits"))
        .agg(F.count("*"), F.min("count"))
        .collect()
    )
    cumulative_words, min_count = 0, 0
    for _, bin_size, min_count in sorted(histogram, reverse=True):
        if (cumulative_words := cumulative_words + bin_size) >= top_n:
            break
    return (
        eligible.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(top_n)
        .toArrow()
    )


def run_exchange_clustering(
    bigrams: np.ndarray, class_count: int, max_sweeps: int = MAX_SWEEPS
) -> np.ndarray:
    """Return a class for each row of a bigram matrix whose last two rows represent rare words and end of text."""
    core_size = len(bigrams) - 2
    classes = np.append(
        FIRST_LEARNED + np.arange(core_size) % (class_count - FIRST_LEARNED),
        [RARE, END],
    )
    membership = np.eye(class_count)[classes]
    transitions = membership.T @ bigrams @ membership

    def update_transitions(word_class: int, sign: int) -> None:
        transitions[word_class, :] += sign * right
        transitions[:, word_class] += sign * left
        transitions[word_class, word_class] += sign * self_count

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in range(core_size):
            self_count = bigrams[word, word]
            right, left = (
                np.bincount(classes, counts, class_count)
                for counts in (bigrams[word], bigrams[:, word])
            )
            right[classes[word]] -= self_count
            left[classes[word]] -= self_count
            update_transitions(classes[word], -1)
            gains = _insertion_gains(transitions, left, right, self_count)
            best = FIRST_LEARNED + np.argmax(gains[FIRST_LEARNED:])
            if gains[best] > gains[classes[word]] + 1e-6:
                classes[word] = best
            update_transitions(classes[word], 1)
        if np.array_equal(previous_classes, classes):
            break
    return classes


def _insertion_gains(
    transitions: np.ndarray, left: np.ndarray, right: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the exact log-likelihood change from adding a word with these neighbour counts to each class."""

    def xlogx_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
        return (counts + added) * np.log(
            np.maximum(counts + added, 1)
        ) - counts * np.log(np.maximum(counts, 1))

    diag = np.diagonal(transitions)
    diag_correction = (
        xlogx_delta(diag, left + right + self_count)
        - xlogx_delta(diag, left)
        - xlogx_delta(diag, right)
    )
    gains = xlogx_delta(transitions, right[None, :]).sum(axis=1) + xlogx_delta(
        transitions, left[:, None]
    ).sum(axis=0)
    return (
        gains
        + diag_correction
        - 2 * xlogx_delta(transitions.sum(axis=1), right.sum() + self_count)
    )


def _neighbour_gains(transitions: np.ndarray) -> np.ndarray:
    """Return the gain per left, then right, neighbour of each class, for a word much rarer than its target class."""
    priors = (transitions.sum(axis=1) + 1) / (transitions.sum() + len(transitions))
    smoothed_counts = [
        counts + len(transitions) * priors[:, None]
        for counts in (transitions, transitions.T)
    ]
    return np.vstack(
        [np.log(counts / counts.sum(axis=0)) for counts in smoothed_counts]
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, AGGREGATED_BYTES):
            words, counts = pc.value_counts(
                Words.split(batch["text"], lower=True).values
            ).flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})

    return (
        texts.mapInArrow(count_per_batch, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _count_core_bigrams(texts: DataFrame, core_vocab: pa.Array) -> np.ndarray:
    """Count bigrams over the core words plus two extra symbols: any non-core word, and end of text."""
    size = len(core_vocab) + 2

    def iter_bigram_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text_slice in iter_text_slices(batch["text"]):
            words = Words.split(batch["text"][text_slice], lower=True)
            word_ids = np.insert(
                words.places_in(core_vocab).astype(np.int64), words.offsets, size - 1
            )
            yield word_ids[:-1] * size + word_ids[1:]

    return count_by_index(texts, iter_bigram_indices, size * size).reshape(size, size)


def _count_neighbour_classes(
    texts: DataFrame, core_vocab: pa.Array, classes: np.ndarray, class_count: int
) -> DataFrame:
    """Return ``neighbours`` for each non-core word, with entries packed as 256 * count + a (side, class) index."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, AGGREGATED_BYTES):
            words = Words.split(batch["text"], lower=True)
            word_classes = classes.astype(np.uint8)[words.places_in(core_vocab)]
            class_ids = np.insert(word_classes, words.offsets, END)
            positions = np.flatnonzero(class_ids == RARE)
            rare_words, word_ids = words.where(word_classes == RARE).numbered()
            keys = [
                word_ids << 8 | class_ids[positions - 1],
                word_ids << 8 | class_ids[positions + 1] + class_count,
            ]
            distinct_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            offsets = np.searchsorted(
                distinct_keys, np.arange(len(rare_words) + 1) << 8
            )
            neighbours = pa.ListArray.from_arrays(
                offsets, counts << 8 | distinct_keys & 0xFF
            )
            yield pa.record_batch(
                {"word": rare_words.cast(pa.binary()), "neighbours": neighbours}
            )

    return texts.mapInArrow(count_per_batch, "word binary, neighbours array<long>")


def _sum_neighbours(
    batches: Iterator[pa.RecordBatch], width: int
) -> tuple[pa.Array, np.ndarray]:
    """Sum one bucket's neighbour counts incrementally; memory scales with distinct words, not occurrences."""
    words = pa.array([], pa.binary())
    totals = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays([words, batch["word"]]).dictionary_encode()
        word_ids = encoded.indices[len(words) :].to_numpy()
        words = encoded.dictionary
        if len(words) * width > len(totals):
            totals = np.pad(totals, (0, 2 * len(words) * width - len(totals)))
        packed = batch["neighbours"].flatten().to_numpy()
        flat_indices = np.repeat(
            word_ids * width, batch["neighbours"].value_lengths().to_numpy()
        ) + (packed & 0xFF)
        np.add.at(totals, flat_indices, packed >> 8)
    return words, totals[: len(words) * width].reshape(-1, width)
