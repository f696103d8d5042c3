"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Each text is split at boundaries determined by its content. Identical chunks share an id, verified
against their bytes, and each text is represented by its *manifest*: the ordered list of its chunk
ids. Only distinct chunks and compact manifests are shuffled, never a whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskledger.llm.documents import (
    DOC_KEY_COLUMNS,
    select_canonical_rows,
    filter_by_keep_flags,
    key_columns,
    unique_row_id,
    text_or_empty,
)
from riskledger.llm.frames import bind_once
from riskledger.operators.skew import broadcast_if_small
from riskledger.workspace import release_shuffle_files, scratch_tables, stage

CHUNK_WORDS = 256
MAX_CHUNK_BYTES = 1 << 14
# Matches any whitespace run except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ("row_no", "doc_id", *DOC_KEY_COLUMNS, "text_sha256")


def find_exact_duplicates(
    docs: DataFrame, chunk_words: int = CHUNK_WORDS, digest_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Return one row per input row with ``doc_id``, the document key, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null and empty texts are equal. Null ids sort last, and exactly one of any identical rows is kept. Long
    texts are compared in full. Other columns are ignored, and empty input produces empty output.
    ``chunk_words`` and ``digest_bits`` are passed to `build_chunk_manifests` and never affect the result.
    """
    with scratch_tables(docs.sparkSession) as persist:
        flagged_df = select_canonical_rows(
            build_chunk_manifests(docs, chunk_words, digest_bits), ["recipe"]
        )
        return persist(
            flagged_df.select(
                "doc_id",
                *DOC_KEY_COLUMNS,
                "keep_id",
                "group_size",
                "kept",
                "text_sha256",
            ),
            "exact-copies",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per `find_exact_duplicates` group, preserving all columns."""
    return filter_by_keep_flags(docs, find_exact_duplicates(docs))


def build_chunk_manifests(
    docs: DataFrame, chunk_words: int = CHUNK_WORDS, digest_bits: int = 64
) -> DataFrame:
    """Build each row's manifest of chunk ids in the ``recipe`` column.

    A chunk id consists of a ``digest`` and a ``variant``, the chunk's rank among the distinct chunks with that
    digest. Two ids are equal if and only if their chunks are. Chunks average ``chunk_words`` words.
    """
    text = regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")
    normalised_df = docs.select("doc_id", *key_columns(), text.alias("normalised"))
    chunked_df = normalised_df.withColumns(
        {
            "text_sha256": sha2("normalised", 256),
            "chunks": split_content_defined_chunks(col("normalised"), chunk_words),
        }
    )
    digests = transform(
        "chunks", lambda chunk: shiftrightunsigned(xxhash64(chunk), 64 - digest_bits)
    )
    staged_df = stage(
        chunked_df.drop("normalised").select(
            "*", digests.alias("digests"), unique_row_id()
        ),
        "chunks",
    )

    occurrences = staged_df.select(
        *DOCUMENT_COLUMNS, posexplode(arrays_zip("chunks", "digests"))
    ).select(
        *DOCUMENT_COLUMNS,
        "pos",
        col("col.chunks").alias("chunk"),
        col("col.digests").alias("digest"),
    )
    distinct_chunks = occurrences.select("digest", "chunk").distinct()
    collisions = stage(
        distinct_chunks.groupBy("digest").count().where("count > 1").select("digest"),
        "ambiguous-digests",
    )
    release_shuffle_files(docs.sparkSession)
    if collision_count := collisions.count():
        return _build_manifests_with_collisions(
            occurrences, broadcast_if_small(collisions, collision_count)
        )
    manifest = transform("digests", lambda digest: _make_chunk_id(digest, lit(1)))
    return staged_df.select(*DOCUMENT_COLUMNS, manifest.alias("recipe"))


def split_content_defined_chunks(
    text: Column, chunk_words: int = CHUNK_WORDS
) -> Column:
    """Split a text into binary chunks that concatenate back to the original.

    A chunk ends wherever the hash of its last two words is divisible by ``chunk_words``, so an edit
    affects only nearby chunks. A segment with no such boundary is split every `MAX_CHUNK_BYTES` bytes.
    """

    def split_segments(words: Column) -> Column:
        word_count = size(words)

        def is_boundary(end: Column) -> Column:
            bigram_hash = F.hash(get(words, end - 2), get(words, end - 1))
            return (end == 0) | (end == word_count) | (bigram_hash % chunk_words == 0)

        def build_segment(start: Column, end: Column) -> Column:
            joined = array_join(F.slice(words, start + 1, end - start), " ")
            return (
                when(end < word_count, concat(joined, lit(" ")))
                .otherwise(joined)
                .cast("binary")
            )

        def split_at_boundaries(ends: Column) -> Column:
            return zip_with(
                F.slice(ends, 1, size(ends) - 1),
                F.slice(ends, 2, size(ends) - 1),
                build_segment,
            )

        return bind_once(
            F.filter(sequence(lit(0), word_count), is_boundary), split_at_boundaries
        )

    def split_by_max_size(segment: Column) -> Column:
        starts = sequence(
            lit(1), greatest(length(segment), lit(1)), lit(MAX_CHUNK_BYTES)
        )
        return transform(
            starts, lambda start: substring(segment, start, MAX_CHUNK_BYTES)
        )

    return flatten(
        transform(bind_once(split(text, " "), split_segments), split_by_max_size)
    )


def _build_manifests_with_collisions(
    occurrences: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Build the manifests, resolving hash collisions by comparing chunk bytes."""
    colliding_df = occurrences.join(collisions, "digest", "left_semi")
    variant_rank = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = (
        colliding_df.select("digest", "chunk")
        .distinct()
        .withColumn("variant", variant_rank)
    )
    non_colliding_df = occurrences.join(collisions, "digest", "left_anti").withColumn(
        "variant", lit(1)
    )
    resolved_df = non_colliding_df.unionByName(
        colliding_df.join(variants, ["digest", "chunk"])
    )
    entry = struct(
        "pos", _make_chunk_id(col("digest"), col("variant")).alias("identifier")
    )
    manifest = sort_array(collect_list(entry))["identifier"]
    return stage(
        resolved_df.groupBy(*DOCUMENT_COLUMNS).agg(manifest.alias("recipe")), "recipes"
    )


def _make_chunk_id(digest: Column, variant: Column) -> Column:
    return struct(digest.alias("digest"), variant.alias("variant"))
