"""Substring deduplication: remove repeated passages from a corpus by iteratively doubling the window length.

A word window can repeat only if its sub-windows do. The search therefore starts with short windows and
extends only the repeated ones to twice their length, until no candidates remain.

To avoid counting every short window, each window is represented by its *minimiser*, the half-length
sub-window with the smallest hash. Equal windows have equal minimisers, and adjacent windows usually share
one, so only about a tenth of the short windows are counted, with no false negatives. Full windows are
compared by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from riskledger.llm.arrays import ranges_to_mask, expand_ranges, combine_hashes
from riskledger.llm.documents import (
    DOC_KEY_COLUMNS,
    left_join_as_struct,
    key_columns,
    utf8_text,
)
from riskledger.llm.words import Words, split_batches, iter_text_slices
from riskledger.operators.skew import prefilter_by_keys
from riskledger.workspace import release_shuffle_files, scratch_tables, stage

WINDOW_WORDS = 35
# Windows shorter than this repeat too often in ordinary prose to prune any candidates.
SEED_WORDS = 8
POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the input.

    Words are split on ASCII whitespace. All occurrences are removed, including the first and those within a
    single document, so no tie-breaking is needed and duplicate rows count as repeats of each other. Every row
    is returned regardless of its id, with ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words,
    joined by spaces) added or overwritten. Null text has no words. Long texts are not truncated, and empty
    input returns an empty DataFrame. ``seed_words`` affects performance only.
    """
    with scratch_tables(docs.sparkSession) as persist_result:
        _, repeats = next(iter_repeated_windows(docs, window_words, seed_words))
        joined, struct_name = left_join_as_struct(
            docs, persist_result(repeats, "repeated-windows")
        )

    @arrow_udf("n_words long, n_removed long, kept_text binary")
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(texts[chunk], starts[chunk], window_words)
                for chunk in iter_text_slices(texts)
            ]
        )

    joined = joined.withColumn(
        struct_name,
        remove_windows_udf.asNondeterministic()(
            utf8_text(), col(struct_name)["starts"]
        ),
    )
    counts = {name: col(struct_name)[name] for name in ("n_words", "n_removed")}
    return joined.withColumns(
        {**counts, "kept_text": col(struct_name)["kept_text"].cast("string")}
    ).drop(struct_name)


def iter_repeated_windows(
    docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (length, repeated windows) pairs, doubling from ``window_words``; the last DataFrame is empty.

    Each DataFrame has one row per document key with repeats. ``starts`` holds the ranges (``first``, ``end``)
    of word positions at which a repeated window begins. Each level is computed lazily.
    """
    if window_words < 1 or seed_words < 1:
        raise ValueError("a window needs at least one word")
    candidate_texts = docs.select(*key_columns(), utf8_text().alias("text"))
    all_starts = array(_make_range(lit(0), _word_count("text") - window_words + 1))
    candidate_windows = candidate_texts.select(
        *DOC_KEY_COLUMNS, all_starts.alias("starts")
    ).dropDuplicates(list(DOC_KEY_COLUMNS))
    for length in _get_doubling_lengths(window_words)[:-1]:
        if length >= seed_words:
            candidate_windows = _prune_candidates(
                candidate_windows,
                _find_unique_windows(candidate_texts, length, window_words),
            )
            candidate_texts = _materialise_candidate_texts(
                candidate_windows, candidate_texts
            )
    while True:
        repeats = _prune_candidates(
            candidate_windows,
            _find_unique_windows(candidate_texts, window_words, window_words),
        )
        yield window_words, repeats
        if repeats.isEmpty():
            return
        candidate_windows = _propose_doubled_windows(repeats, window_words)
        window_words = 2 * window_words
        candidate_texts = _materialise_candidate_texts(
            candidate_windows, candidate_texts
        )


def _find_unique_windows(
    candidate_texts: DataFrame, length: int, window_words: int
) -> DataFrame:
    """Return, per document key, the candidate windows whose minimiser of ``length`` words occurs only once.

    Without a ``starts`` column, every window is a candidate. Only unique windows are returned, so a passage
    shared by many documents is reduced to a pre-aggregated count and never reaches a join.
    """

    def map_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_minimisers(batch, length, window_words)
            for batch in split_batches(batches)
        )

    schema = "head long, tail long, doc_no long, text_hash long, first int, end int"
    position_aggs = [
        F.min(name).alias(name) for name in (*DOC_KEY_COLUMNS, "first", "end")
    ]
    counts = (
        candidate_texts.mapInArrow(map_minimisers, schema)
        .groupBy("head", "tail")
        .agg(count("*").alias("n"), *position_aggs)
    )
    unique_by_doc = (
        counts.where("n = 1").repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS)
    )
    return unique_by_doc.agg(collect_list(struct("first", "end")).alias("lone"))


def _prune_candidates(
    candidate_windows: DataFrame, unique_windows: DataFrame
) -> DataFrame:
    remaining_starts = coalesce(_subtract_ranges(col("starts"), col("lone")), "starts")
    pruned = stage(
        _with_starts(
            candidate_windows.join(unique_windows, list(DOC_KEY_COLUMNS), "left"),
            remaining_starts,
        ),
        "repeat-candidates",
    )
    release_shuffle_files(candidate_windows.sparkSession)
    return pruned


def _propose_doubled_windows(repeats: DataFrame, length: int) -> DataFrame:
    """Return candidate windows of ``2 * length`` words whose sub-windows of ``length`` words all repeat."""
    return _with_starts(
        repeats,
        transform("starts", lambda x: _make_range(x["first"], x["end"] - length)),
    )


def _materialise_candidate_texts(
    candidate_windows: DataFrame, previous_texts: DataFrame
) -> DataFrame:
    """Materialise the texts that still have candidate windows, so the next level scans only those."""
    texts = prefilter_by_keys(
        previous_texts.drop("starts"),
        candidate_windows.select(*DOC_KEY_COLUMNS),
        candidate_windows.count(),
    )
    candidate_texts = stage(
        texts.join(candidate_windows, list(DOC_KEY_COLUMNS)), "candidate-texts"
    )
    release_shuffle_files(candidate_windows.sparkSession)
    return candidate_texts


def _with_starts(candidate_windows: DataFrame, ranges: Column) -> DataFrame:
    non_empty_ranges = F.filter(ranges, lambda x: x["first"] < x["end"])
    return candidate_windows.select(
        *DOC_KEY_COLUMNS, non_empty_ranges.alias("starts")
    ).where(size("starts") > 0)


def _subtract_ranges(ranges: Column, excluded: Column) -> Column:
    """Subtract disjoint ``excluded`` ranges from the ranges containing them; each one splits its range in two."""
    range_starts = concat(ranges["first"], excluded["end"])
    range_ends = concat(ranges["end"], excluded["first"])
    return zip_with(sort_array(range_starts), sort_array(range_ends), _make_range)


def _make_range(first: Column, end: Column) -> Column:
    return struct(first.alias("first"), end.alias("end"))


def _word_count(column: str) -> Column:
    @arrow_udf("int")
    def count_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [Words.split(texts[chunk]).counts for chunk in iter_text_slices(texts)]
            ),
            pa.int32(),
        )

    return count_words_udf.asNondeterministic()(column)


def _get_doubling_lengths(length: int) -> list[int]:
    """Return window lengths from 1 to ``length``, where each is half the next, rounded up."""
    return [1] if length == 1 else [*_get_doubling_lengths((length + 1) // 2), length]


def _compute_minimisers(
    batch: pa.RecordBatch, length: int, window_words: int
) -> pa.RecordBatch:
    """Return one row per run of consecutive candidate windows sharing a minimiser, with the minimiser's hash."""
    words = Words.split(batch["text"])
    if "starts" in batch.schema.names:
        range_starts, range_ends = _word_ranges(words, batch["starts"])
    else:
        range_starts = words.offsets[:-1]
        range_ends = np.maximum(
            words.offsets[1:] - window_words + 1, words.offsets[:-1]
        )
    window_starts = expand_ranges(range_starts, range_ends - range_starts)

    steps = list(pairwise(_get_doubling_lengths(window_words)))
    hashes = {1: words.hashes()}
    for short_len, long_len in steps:
        hashes[long_len] = combine_hashes(
            hashes[short_len][: short_len - long_len],
            hashes[short_len][long_len - short_len :],
        )
    minimiser_starts = window_starts
    for short_len, long_len in reversed(steps):
        if short_len >= length:
            minimiser_starts = _sliding_argmin(
                hashes[short_len], long_len - short_len + 1
            )[minimiser_starts]

    run_starts = np.flatnonzero(
        (np.diff(minimiser_starts, prepend=-1) != 0)
        | (np.diff(window_starts, prepend=-2) != 1)
    )
    minimiser_starts = minimiser_starts[run_starts]
    text_indices = words.owners[window_starts[run_starts]]
    # A hash collision at a lower level only adds a false-positive candidate, so 64 bits are enough there.
    tail = (
        hashes[(length + 1) // 2][minimiser_starts + length // 2]
        if length == window_words
        else np.zeros_like(minimiser_starts)
    )
    first = (window_starts[run_starts] - words.offsets[text_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "head": hashes[length][minimiser_starts].view(np.int64),
            "tail": tail.view(np.int64),
            **{name: batch[name].take(text_indices) for name in DOC_KEY_COLUMNS},
            "first": first,
            "end": first
            + np.diff(run_starts, append=len(window_starts)).astype(np.int32),
        }
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & POSITION_MASK).astype(np.int64)


def _word_ranges(words: Words, starts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text word ranges to offsets into the flattened word array."""
    base_offsets = np.repeat(
        words.offsets[:-1], starts.value_lengths().fill_null(0).to_numpy()
    )
    range_starts, range_ends = starts.flatten().flatten()
    return base_offsets + range_starts.to_numpy(), base_offsets + range_ends.to_numpy()


def _remove_windows(
    texts: pa.Array, starts: pa.ListArray, window_words: int
) -> pa.StructArray:
    words = Words.split(texts)
    range_starts, range_ends = _word_ranges(words, starts)
    remaining_words = words.where(
        ~ranges_to_mask(range_starts, range_ends + window_words - 1, len(words.values))
    )
    fields = [
        pa.array(words.counts),
        pa.array(words.counts - remaining_words.counts),
        remaining_words.joined().cast(pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])
