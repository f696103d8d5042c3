"""Byte-level BPE encoding and decoding of full documents.

Both operations are row-wise and require no shuffle. The vocabulary has a fixed size and is broadcast.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskledger.llm.arrays import (
    unpack_binary_array,
    sizes_to_offsets,
    release_freed_memory,
)
from riskledger.llm.documents import utf8_text
from riskledger.llm.lockstep import LockstepEncoder
from riskledger.llm.pieces import SPLIT_PATTERN, PreTokenizer
from riskledger.llm.transducer import Utf8StreamDecoder
from riskledger.llm.words import SLICE_BYTES, iter_text_slices

DECODE_CHUNK_BYTES = 1 << 16
ROUND_TRIP_COLUMNS = ["token_ids", "ids_sha256", "decoded"]
REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE vocabulary without special tokens.

    Attributes:
        ranks: Mapping from token bytes to token id. The id is also the token's merge priority.
        pattern: Pre-tokenization regex whose matches are encoded separately. Character classes follow Unicode 16.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a rank file with one Base64 token and its id per line. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, replacing any existing column of that name.

    Null or empty text produces no tokens, and invalid UTF-8 is treated as U+FFFD. Runtime is linear in
    text length. Rows are encoded independently, so duplicate rows, null ids and other columns pass
    through, and empty input produces empty output.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _get_cached_codec(tokenizer_bc).encode(texts)
            for texts in _iter_text_slices(batches)
        )

    # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it for every expression that reads the ids.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()(utf8_text()))


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    tokenizer_bc = _broadcast_tokenizer(encoded_df, tokenizer)

    @arrow_udf("string")
    def decode_udf(token_lists: pa.Array) -> pa.Array:
        return _get_cached_codec(tokenizer_bc).decode(token_lists)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode` and then `decode` in one worker, using half the memory of running them separately.

    Also add ``ids_sha256``, the hex digest of the ids serialised as little-endian unsigned 32-bit integers.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer)

    @arrow_udf("token_ids array<int>, ids_sha256 string, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _get_cached_codec(tokenizer_bc)
        for token_lists in map(codec.encode, _iter_text_slices(batches)):
            digests = pa.array(
                [
                    hashlib.sha256(ids.astype("<u4")).hexdigest()
                    for ids in _iter_token_ids(token_lists)
                ]
            )
            yield pa.StructArray.from_arrays(
                [token_lists, digests, codec.decode(token_lists)], ROUND_TRIP_COLUMNS
            )

    result_df = docs.withColumn(
        "token_ids", round_trip_udf.asNondeterministic()(utf8_text())
    )
    return result_df.withColumns(
        {name: col("token_ids")[name] for name in ROUND_TRIP_COLUMNS}
    )


def decode_stream(
    id_batches: Iterable[Sequence[int]], id_to_bytes: Mapping[int, bytes]
) -> Iterator[str]:
    """Decode batches of ids incrementally, buffering a character that spans tokens until its last byte arrives."""
    decoder = Utf8StreamDecoder()
    for ids in id_batches:
        yield decoder.feed(
            b"".join(map(id_to_bytes.get, ids, repeat(REPLACEMENT_BYTES)))
        )
    yield decoder.close()


class _Codec:
    """BPE encoder and decoder for Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._splitter = PreTokenizer(pattern)
        self._encoder = LockstepEncoder(ranks)
        self._ids = pa.array(ranks.values(), pa.int64())
        self._spellings = pa.array([*ranks, REPLACEMENT_BYTES], pa.large_binary())

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        pieces = self._splitter.split(texts)
        # Encode in slices to bound the working arrays and new encoder transitions, even within one very long text.
        encoded = [
            self._encoder.encode(pieces.values[span])
            for span in iter_text_slices(pieces.values, 2 * SLICE_BYTES)
        ]
        token_lists = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        return pa.ListArray.from_arrays(
            _get_list_offsets(token_lists)[pieces.offsets], token_lists.flatten()
        )

    def decode(self, token_lists: pa.ListArray) -> pa.StringArray:
        vocab_indices = pc.index_in(
            token_lists.flatten().cast(pa.int64()), self._ids
        ).fill_null(len(self._ids))
        token_offsets, data = unpack_binary_array(self._spellings.take(vocab_indices))
        text_offsets = token_offsets[_get_list_offsets(token_lists)].tolist()
        return pa.array(
            (
                _decode_in_chunks(data[start:end])
                for start, end in pairwise(text_offsets)
            ),
            pa.string(),
        )


def _iter_text_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield a task's texts in slices, releasing freed memory because the worker also holds the transition cache."""
    for texts in batches:
        release_freed_memory()
        for span in iter_text_slices(texts):
            yield texts[span]
    release_freed_memory()


def _decode_in_chunks(data: np.ndarray) -> str:
    decoder = Utf8StreamDecoder()
    step = DECODE_CHUNK_BYTES
    return (
        "".join(
            decoder.feed(data[i : i + step].tobytes())
            for i in range(0, len(data), step)
        )
        + decoder.close()
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        {"ranks": dict(tokenizer.ranks), "pattern": tokenizer.pattern}
    )


def _get_cached_codec(tokenizer_bc: Broadcast) -> _Codec:
    """Return the codec, cached on the worker's broadcast value so that later tasks reuse its transitions."""
    if "codec" not in tokenizer_bc.value:
        tokenizer_bc.value["codec"] = _Codec(**tokenizer_bc.value)
    return tokenizer_bc.value["codec"]


def _iter_token_ids(token_lists: pa.ListArray) -> Iterator[np.ndarray]:
    ids = token_lists.flatten().fill_null(-1).to_numpy()
    offsets = _get_list_offsets(token_lists)
    return (ids[offsets[row] : offsets[row + 1]] for row in range(len(token_lists)))


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
