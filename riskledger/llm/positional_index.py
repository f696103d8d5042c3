"""A persistent positional inverted index of a corpus, with phrase and proximity search.

The corpus is partitioned into *segments*, each a few megabytes of whole documents with consecutive word
positions. A term has one posting list per segment, so even the most frequent term is spread over as
many rows as there are segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskledger.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    slice_by_budget,
    release_freed_memory,
)
from riskledger.llm.documents import DOC_KEY_COLUMNS, key_columns, utf8_text
from riskledger.llm.words import (
    NON_ALPHANUMERIC_BYTES,
    Words,
    split_batches,
    iter_text_slices,
)
from riskledger.operators.skew import broadcast_if_small
from riskledger.workspace import stage

SEGMENT_BYTES = 8 << 20
# Each task searches one segment for a block of about this many phrases.
PHRASES_PER_BLOCK = 50_000
CANDIDATE_BATCH_SIZE = 1 << 19
# Disable dictionary encoding, since terms and posting lists rarely repeat within a file.
WRITER_OPTIONS = {"parquet.enable.dictionary": "false"}

DOCUMENT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", *DOC_KEY_COLUMNS, "n_words")]
)
# Positions are ascending little-endian 32-bit integers. Each segment lists its documents in a row with a null term.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.binary(),
        "frequency": pa.int64(),
        "positions": pa.binary(),
        "documents": pa.list_(DOCUMENT_TYPE),
    }
)
MATCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("segment", "place", "source_no", "start", "end"), pa.int64()),
        "exact": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PositionalIndex:
    """Posting lists for every term in a corpus. Terms are runs of letters, digits and non-ASCII, with A-Z lowercased."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index all texts in full without a shuffle, writing to a new directory at ``path`` or in the shared directory."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            release_freed_memory()
            for segment, batch in enumerate(
                split_batches(batches, segment_bytes), first_segment
            ):
                yield from _build_inverted_index(segment, batch)
            release_freed_memory()

        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            *key_columns(),
            utf8_text().alias("text"),
        )
        index_rows = texts.mapInArrow(index_partition, from_arrow_schema(INDEX_SCHEMA))
        if path is None:
            return cls(stage(index_rows, "positional-index", WRITER_OPTIONS))
        index_rows.write.options(**WRITER_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an existing index, for example to search it for a new benchmark."""
        return cls(spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``segment``, ``place`` (index in the segment), ``doc_id``, key and ``n_words``."""
        exploded = self.table.select(
            "segment", posexplode("documents").alias("place", "document")
        )
        return exploded.select("segment", "place", "document.*")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Search for phrases, given as ``terms`` (a non-empty array of words) and their ``source_no``.

        A phrase matches at each occurrence of its rarest term where every other term is within ``slop``
        positions of its expected position, in the same document. A match is ``exact`` if no term is
        displaced. Overlapping matches from one source are merged only within a block. Each output row
        has the document's ``segment`` and ``place``, ``source_no``, the word range from ``start`` to ``end``
        (exclusive) and ``exact``.
        """
        phrases = stage(
            phrases.withColumn("phrase_no", monotonically_increasing_id()), "phrases"
        )
        block_count = phrases.count() // phrases_per_block + 1
        phrases = phrases.withColumn(
            "block", pmod(F.hash("phrase_no"), lit(block_count))
        )
        exploded_terms = posexplode(col("terms").cast("array<binary>")).alias(
            "offset", "term"
        )
        query_terms = phrases.select("phrase_no", "source_no", "block", exploded_terms)
        # Count a long term as several rows, so that the row count also bounds the broadcast size in bytes.
        weighted_row_count = (
            query_terms.agg(F.sum(ceil(length("term") / 64))).first()[0] or 0
        )

        blocks_by_term = query_terms.groupBy("term").agg(
            collect_set("block").alias("blocks")
        )
        postings = self.table.drop("documents").join(
            broadcast_if_small(blocks_by_term, weighted_row_count), "term"
        )
        doc_lengths = self.table.where(col("documents").isNotNull()).select(
            "segment",
            col("documents.n_words").alias("lengths"),
            lit(list(range(block_count))).alias("blocks"),
        )
        index_rows = postings.drop("frequency").unionByName(
            doc_lengths, allowMissingColumns=True
        )
        index_rows = index_rows.withColumn("block", explode("blocks")).drop("blocks")

        def match_group(plans: pa.Table, index_rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _match_segment(plans, index_rows, slop), MATCH_SCHEMA
            )

        plans = _plan_segment_queries(query_terms, postings, weighted_row_count)
        cogrouped = plans.groupBy("segment", "block").cogroup(
            index_rows.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(match_group, from_arrow_schema(MATCH_SCHEMA))


def _plan_segment_queries(
    query_terms: DataFrame, postings: DataFrame, weighted_row_count: int
) -> DataFrame:
    """Sort each phrase's ``terms`` and ``offsets`` rarest first, and route it to the segments with its rarest term."""
    term_segments = stage(
        postings.select("term", "segment", "frequency"), "term-presence"
    )
    frequencies = term_segments.groupBy("term").agg(
        F.sum("frequency").alias("frequency")
    )
    # A term missing from the corpus has a null frequency and sorts first, so its phrase is routed to no segment.
    rarest_first = sort_array(collect_list(struct("frequency", "offset", "term")))
    plans = query_terms.join(
        broadcast_if_small(frequencies, weighted_row_count), "term", "left"
    ).groupBy("phrase_no", "source_no", "block")
    plans = plans.agg(
        rarest_first["term"].alias("terms"), rarest_first["offset"].alias("offsets")
    )
    routed = term_segments.join(
        broadcast_if_small(
            plans.withColumn("term", col("terms")[0]), weighted_row_count
        ),
        "term",
    )
    columns = ["segment", "block", "source_no", "terms", "offsets"]
    return routed.select(*columns).toDF(*columns)


def _build_inverted_index(
    segment: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words, word_counts = _dictionary_encode_words(batch["text"])
    terms = words.dictionary
    sort_keys = words.indices.to_numpy().astype(np.int64)
    frequencies = np.bincount(sort_keys, minlength=len(terms))
    sort_keys <<= 32
    sort_keys |= np.arange(len(sort_keys))
    sort_keys.sort()
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets(frequencies)),
        pa.py_buffer(sort_keys.astype("<u4")),
    ]
    positions = pa.Array.from_buffers(pa.large_binary(), len(terms), buffers)
    yield _build_index_batch(
        segment, term=terms, frequency=pa.array(frequencies), positions=positions
    )

    fields = [
        *batch.select(["doc_id", *DOC_KEY_COLUMNS]).columns,
        pa.array(word_counts),
    ]
    documents = pa.StructArray.from_arrays(fields, fields=list(DOCUMENT_TYPE))
    yield _build_index_batch(
        segment, documents=pa.ListArray.from_arrays([0, len(documents)], documents)
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text word counts.

    Splitting uses many times a text's size in memory, so texts are processed in chunks.
    """
    word_chunks = [
        Words.split(texts[chunk], NON_ALPHANUMERIC_BYTES, lower=True)
        for chunk in iter_text_slices(texts)
    ]
    words = pa.concat_arrays(
        [chunk.values for chunk in word_chunks]
    ).dictionary_encode()
    return words, np.concatenate([chunk.counts for chunk in word_chunks])


def _build_index_batch(segment: int, **columns: pa.Array) -> pa.RecordBatch:
    row_count = len(next(iter(columns.values())))
    columns["segment"] = pa.array(np.full(row_count, segment))
    arrays = [
        columns.get(field.name, pa.nulls(row_count)).cast(field.type)
        for field in INDEX_SCHEMA
    ]
    return pa.record_batch(arrays, schema=INDEX_SCHEMA)


def _match_segment(
    plans: pa.Table, index_rows: pa.Table, slop: int
) -> Iterator[pa.RecordBatch]:
    """Intersect one segment's offset-adjusted posting lists for each phrase, starting with its rarest term."""
    if not plans.num_rows:
        return
    doc_starts = sizes_to_offsets(pc.list_flatten(index_rows["lengths"]).to_numpy())
    postings = index_rows.filter(index_rows["term"].is_valid())
    posting_sizes = pc.binary_length(postings["positions"]).to_numpy() // 4
    positions = np.frombuffer(
        b"".join(postings["positions"].to_pylist()), "<u4"
    ).astype(np.int64)
    # Pack all posting lists into one sorted array of (list index, position), ending in a sentinel that never matches.
    packed_postings = np.append(
        np.repeat(np.arange(len(posting_sizes)) << 32, posting_sizes) | positions,
        np.iinfo(np.int64).max,
    )

    phrase_lengths = pc.list_value_length(plans["terms"]).to_numpy()
    first_term_idx = sizes_to_offsets(phrase_lengths)[:-1]
    offsets = pc.list_flatten(plans["offsets"]).to_numpy()
    posting_idx = pc.index_in(pc.list_flatten(plans["terms"]), postings["term"]).cast(
        pa.int64()
    )
    posting_idx = posting_idx.fill_null(len(posting_sizes)).to_numpy()
    rarest_idx = posting_idx[first_term_idx]
    posting_starts = sizes_to_offsets(posting_sizes)
    sources = plans["source_no"].to_numpy()

    def intersect_postings(
        phrase_idx: np.ndarray, start: np.ndarray, doc_idx: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        for step in range(1, phrase_lengths.max()):
            term_idx = first_term_idx[phrase_idx] + np.minimum(
                step, phrase_lengths[phrase_idx] - 1
            )
            min_position = np.maximum(
                start + offsets[term_idx] - slop, doc_starts[doc_idx]
            )
            max_position = np.minimum(
                start + offsets[term_idx] + slop, doc_starts[doc_idx + 1] - 1
            )
            base = posting_idx[term_idx] << 32
            is_match = (
                packed_postings[np.searchsorted(packed_postings, base + min_position)]
                <= base + max_position
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
            doc_idx = doc_idx[is_match]
        return phrase_idx, start, doc_idx

    for chunk in slice_by_budget(posting_sizes[rarest_idx], CANDIDATE_BATCH_SIZE):
        anchors = positions[
            expand_ranges(
                posting_starts[rarest_idx[chunk]], posting_sizes[rarest_idx[chunk]]
            )
        ]
        phrase_idx = np.repeat(
            np.arange(chunk.start, chunk.stop), posting_sizes[rarest_idx[chunk]]
        )
        start, doc_idx = (
            anchors - offsets[first_term_idx[phrase_idx]],
            np.searchsorted(doc_starts, anchors, "right") - 1,
        )
        for tolerance in sorted({slop, 0}, reverse=True):
            phrase_idx, start, doc_idx = intersect_postings(
                phrase_idx, start, doc_idx, tolerance
            )
            start_in_doc = start - doc_starts[doc_idx]
            end_in_doc = np.minimum(
                start_in_doc + phrase_lengths[phrase_idx], np.diff(doc_starts)[doc_idx]
            )
            spans = _merge_spans(
                doc_idx, sources[phrase_idx], np.maximum(start_in_doc, 0), end_in_doc
            )
            segment = np.full(len(spans[0]), plans["segment"][0].as_py())
            exact = np.full(len(spans[0]), tolerance == 0)
            yield pa.record_batch([segment, *spans, exact], schema=MATCH_SCHEMA)


def _merge_spans(
    doc_idx: np.ndarray, source: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the overlapping spans of each document and source."""
    order = np.lexsort((start, source, doc_idx))
    doc_idx = doc_idx[order]
    source = source[order]
    start = start[order]
    end = end[order]
    group_offset = (
        np.cumsum(
            (np.diff(doc_idx, prepend=-1) != 0) | (np.diff(source, prepend=-1) != 0)
        )
        << 32
    )
    running_max_end = np.maximum.accumulate(group_offset + end)
    first_span_idx = np.flatnonzero(
        group_offset + start > np.append(-1, running_max_end)[:-1]
    )
    return (
        doc_idx[first_span_idx],
        source[first_span_idx],
        start[first_span_idx],
        np.maximum.reduceat(end, first_span_idx),
    )
