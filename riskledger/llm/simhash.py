"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from riskledger.llm.arrays import expand_ranges, sizes_to_offsets, slice_by_budget
from riskledger.llm.documents import (
    DOC_KEY_COLUMNS,
    select_canonical_rows,
    filter_by_keep_flags,
    key_columns,
    unique_row_id,
    utf8_text,
)
from riskledger.llm.frames import with_group_aggregates
from riskledger.llm.hamming_index import find_spanning_edges
from riskledger.llm.words import Words, iter_text_slices
from riskledger.operators.components import find_component_roots
from riskledger.workspace import scratch_tables, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
TEXT_BATCH_SIZE = 4096


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, the document key, ``fingerprint``, ``keep_id`` (the group's
    minimum id), ``group_size`` and ``kept``. Null or blank text has fingerprint zero and is linked like any
    other. Long texts are not truncated. Null ids sort last, and exactly one row is kept among duplicate
    rows. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def add_component_roots(distinct_fingerprints: DataFrame) -> DataFrame:
        distinct_fingerprints = stage(distinct_fingerprints, "distinct-fingerprints")
        roots = find_component_roots(
            find_spanning_edges(
                distinct_fingerprints.select("fingerprint"), max_distance
            )
        )
        joined = distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return joined.withColumn("root", coalesce("root", "fingerprint"))

    with scratch_tables(docs.sparkSession) as persist_result:
        fingerprint_col = fingerprint(utf8_text(), shingle_words).alias("fingerprint")
        fingerprints = stage(
            docs.select("doc_id", *key_columns(), fingerprint_col).select(
                "*", unique_row_id()
            ),
            "fingerprints",
        )
        components = stage(
            with_group_aggregates(
                fingerprints, ["fingerprint"], [], ["row_no"], add_component_roots
            ),
            "fingerprint-roots",
        )
        members = select_canonical_rows(components, ["root"])
        return persist_result(
            members.select(
                "doc_id",
                *DOC_KEY_COLUMNS,
                "fingerprint",
                "keep_id",
                "group_size",
                "kept",
            ),
            "near-copies",
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` group, preserving all input columns."""
    return filter_by_keep_flags(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text_bytes: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of UTF-8 encoded text as a signed integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates. A text shorter than ``shingle_words`` forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in iter_text_slices(texts):
            fingerprints[chunk] = _majority_bits(
                *_hash_shingles(Words.split(texts[chunk], lower=True), shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text_bytes)


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = expand_ranges(words.offsets[:-1], counts)
    joined_text = Words(words.values, words.offsets[[0, -1]]).joined()[0].as_py()
    byte_offsets = sizes_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_starts + np.repeat(widths, counts)] - 1),
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(joined_text[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )
    return hashes, counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes using per-byte histograms."""
    majority = np.zeros((len(counts), 64), np.bool_)
    offsets = sizes_to_offsets(counts)
    for chunk in slice_by_budget(np.ones_like(counts), TEXT_BATCH_SIZE):
        n_texts = len(counts[chunk])
        bin_offsets = np.repeat(np.arange(n_texts) * 256, counts[chunk])
        byte_columns = (
            hashes[offsets[chunk.start] : offsets[chunk.stop]]
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        )
        histograms = (
            np.bincount(bin_offsets + column, minlength=n_texts * 256).reshape(
                n_texts, 256
            )
            for column in byte_columns
        )
        majority[chunk] = (
            2 * np.hstack([histogram @ BYTE_TO_BITS for histogram in histograms])
            > counts[chunk, None]
        )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
