"""Score texts with a class-based n-gram language model (Brown et al., 1992).

    P(word | history) = P(class | classes of the history) x P(word | class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Emission probabilities
use add-one smoothing, with all unknown words treated as one extra member of the rare class. Transition
probabilities are interpolated with lower-order estimates. Counts cover every training token, and the
vocabulary size is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    log10,
    zeroifnull,
)

from riskledger.llm.arrays import sizes_to_offsets, sum_segments
from riskledger.llm.documents import unique_row_id, utf8_text
from riskledger.llm.frames import count_by_index
from riskledger.llm.word_classes import (
    AGGREGATED_BYTES,
    CLASS_COUNT,
    CORE_WORDS,
    END,
    RARE,
    build_lexicon,
    get_most_frequent_words,
)
from riskledger.llm.words import Words, split_batches, iter_text_slices
from riskledger.workspace import scratch_tables, stage

NGRAM_ORDER = 3
MAX_TRANSITIONS = 1 << 22
# The most frequent words use a broadcast lookup, which also keeps them out of the join for the remaining words.
BROADCAST_WORDS = 200_000
# Weight of the lower-order estimate, in pseudo-counts per class.
BACKOFF_WEIGHT = 8.0


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = NGRAM_ORDER,
    class_count: int = CLASS_COUNT,
    core_words: int = CORE_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Fit a model on the rows where ``training`` is true, and score the full text of every row.

    Output columns are ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the log10 probability), ``perplexity`` and ``unigram_score`` (an add-one
    unigram baseline). A null or empty text has only the end token. A null condition is treated as false.
    Rows with null ids and duplicate rows are each counted and scored. Other columns are ignored. Without
    training rows every token is unknown, and empty input produces empty output.
    """
    if order < 1 or class_count**order > MAX_TRANSITIONS:
        raise ValueError(
            f"order must be at least 1, and class_count ** order at most {MAX_TRANSITIONS}"
        )
    texts = docs.select(
        "doc_id",
        coalesce(training, lit(False)).alias("training"),
        utf8_text().alias("text"),
    )
    with scratch_tables(docs.sparkSession) as stage_result:
        lexicon = build_lexicon(
            texts.where("training").select("text"), class_count, core_words
        )
        return stage_result(
            _fit_and_score(
                _tag_word_classes(texts, lexicon, broadcast_words),
                lexicon,
                order,
                class_count,
            ),
            "model-scores",
        )


def estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(class | preceding classes) from n-gram counts, interpolating recursively with lower orders."""
    class_count = len(counts)
    lower_order_probs = (
        estimate_transition_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / class_count
    )
    weight = BACKOFF_WEIGHT * class_count if counts.ndim > 1 else 1.0
    return (counts + weight * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + weight
    )


def _fit_and_score(
    tagged: DataFrame, lexicon: DataFrame, order: int, class_count: int
) -> DataFrame:
    """Count the class n-grams of the training rows, and score every row from its classes and word counts."""

    def iter_ngram_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            _encode_ngrams(batch["classes"][chunk], order, class_count)[0]
            for chunk in iter_text_slices(batch["classes"])
        )

    counts = count_by_index(
        tagged.where("training").select("classes"), iter_ngram_ids, class_count**order
    )
    class_token_counts = counts.reshape(-1, class_count).sum(axis=0)
    class_vocab_sizes = np.zeros(class_count)
    for word_class, size in lexicon.groupBy("word_class").count().collect():
        class_vocab_sizes[word_class] = size

    # Emission probability is (word count + 1) / class total; ``log_counts`` already sums the log numerators.
    emission_totals = np.maximum(
        class_token_counts + class_vocab_sizes + (np.arange(class_count) == RARE), 1
    )
    emission_totals[END] = 1
    transitions = estimate_transition_probabilities(
        counts.reshape((class_count,) * order)
    )
    broadcast_scores = tagged.sparkSession.sparkContext.broadcast(
        np.log10(transitions / emission_totals).ravel()
    )

    @arrow_udf("double")
    def score_classes(classes: pa.Array) -> pa.Array:
        encoded_chunks = (
            _encode_ngrams(classes[chunk], order, class_count)
            for chunk in iter_text_slices(classes)
        )
        return pa.array(
            np.concatenate(
                [
                    sum_segments(broadcast_scores.value[ngrams], offsets)
                    for ngrams, offsets in encoded_chunks
                ]
            )
        )

    train_tokens = int(class_token_counts.sum())
    end_token_count = int(class_token_counts[END])
    unigram_total = (
        train_tokens + int(class_vocab_sizes.sum()) + (end_token_count > 0) + 1
    )
    n_tokens = length("classes").cast("long") + 1
    unigram_score = (
        col("log_counts")
        + math.log10(end_token_count + 1)
        - n_tokens * math.log10(unigram_total)
    )
    scored = tagged.select(
        "doc_id",
        "training",
        n_tokens.alias("n_tokens"),
        (col("known_words") + int(end_token_count > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        unigram_score.alias("unigram_score"),
        (col("log_counts") + score_classes.asNondeterministic()("classes")).alias(
            "score"
        ),
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _encode_ngrams(
    classes: pa.Array, order: int, class_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the class n-gram ending at each token, and the token offsets of each text."""
    sequences = classes.to_pylist()
    class_ids = np.frombuffer(bytes([END]).join([*sequences, b""]), np.uint8).astype(
        np.int64
    )
    offsets = sizes_to_offsets([len(sequence) + 1 for sequence in sequences])
    ngrams = class_ids
    for _ in range(order - 1):
        # A history consisting only of end tokens is encoded as 0.
        histories = np.roll(ngrams, 1)
        histories[offsets[:-1]] = 0
        ngrams = histories * class_count + class_ids
    return ngrams, offsets


def _tag_word_classes(
    texts: DataFrame, lexicon: DataFrame, broadcast_words: int
) -> DataFrame:
    """Compute ``classes`` (one byte per word), ``known_words`` and ``log_counts`` for each text."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(
        get_most_frequent_words(lexicon, broadcast_words).combine_chunks()
    )

    def tag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _tag_common_words(batch, broadcast_lexicon.value)
            for batch in split_batches(batches, AGGREGATED_BYTES)
        )

    @arrow_udf("binary")
    def apply_class_updates(classes: pa.Array, updates: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.binary_length(classes).to_numpy())
        class_ids = np.frombuffer(bytearray().join(classes.to_pylist()), np.uint8)
        packed_updates = updates.flatten().to_numpy()
        sizes = updates.value_lengths().fill_null(0).to_numpy()
        class_ids[np.repeat(offsets[:-1], sizes) + (packed_updates >> 8)] = (
            packed_updates & 0xFF
        )
        return pa.array(
            [sequence.tobytes() for sequence in np.split(class_ids, offsets[1:-1])],
            pa.binary(),
        )

    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, training boolean, classes binary, "
        "known_words long, log_counts double, rest array<struct<position: long, word: binary>>"
    )
    partially_tagged = stage(
        texts.mapInArrow(tag_partition, schema).select("*", unique_row_id()),
        "common-word-classes",
    )
    remaining_words = (
        partially_tagged.select("row_no", inline("rest"))
        .join(lexicon, "word")
        .drop("word")
        .repartition("row_no")
    )
    updates_by_row = remaining_words.groupBy("row_no").agg(
        count("*").alias("more_words"),
        F.sum(log10(col("count") + 1)).alias("more_logs"),
        collect_list(col("position") * 256 + col("word_class")).alias("placements"),
    )
    tagged = partially_tagged.join(updates_by_row, "row_no", "left").select(
        "doc_id",
        "training",
        apply_class_updates("classes", "placements").alias("classes"),
        (col("known_words") + zeroifnull("more_words")).alias("known_words"),
        (col("log_counts") + zeroifnull("more_logs")).alias("log_counts"),
    )
    return stage(tagged, "word-classes")


def _tag_common_words(batch: pa.RecordBatch, common_words: pa.Table) -> pa.RecordBatch:
    words = Words.split(batch["text"], lower=True)
    word_indices = words.places_in(common_words["word"].combine_chunks())
    classes = np.append(common_words["word_class"].to_numpy(), RARE).astype(np.uint8)[
        word_indices
    ]
    log_counts = np.log10(np.append(common_words["count"].to_numpy(), 0) + 1)[
        word_indices
    ]
    is_missing = word_indices == common_words.num_rows
    missing = words.where(is_missing)
    positions = np.flatnonzero(is_missing) - words.offsets[missing.owners]
    remaining_words = pa.StructArray.from_arrays(
        [pa.array(positions), missing.values.cast(pa.binary())], ["position", "word"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "training": batch["training"],
            "classes": pa.array(
                [
                    sequence.tobytes()
                    for sequence in np.split(classes, words.offsets[1:-1])
                ]
            ),
            "known_words": words.counts - missing.counts,
            "log_counts": sum_segments(log_counts, words.offsets),
            "rest": pa.ListArray.from_arrays(missing.offsets, remaining_words),
        }
    )
