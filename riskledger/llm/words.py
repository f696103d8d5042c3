"""Split the UTF-8 texts of an Arrow batch into words, using vectorised operations instead of a per-word loop."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskledger.llm.arrays import to_binary_array, sizes_to_offsets, slice_by_budget

# Intermediate arrays take tens of bytes per word, so a task processes about this much text at a time.
SLICE_BYTES = 1 << 20


def bytes_matching(pattern: bytes, flags: int = 0) -> bytes:
    """Return every single byte that matches a regular expression."""
    return bytes(
        value for value in range(256) if re.fullmatch(pattern, bytes([value]), flags)
    )


# Two sets of word separators. Non-ASCII bytes are always part of a word.
WHITESPACE_BYTES = bytes_matching(rb"[\x20\x09-\x0D]")
NON_ALPHANUMERIC_BYTES = bytes_matching(rb"[^0-9A-Za-z\x80-\xFF]")


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes, without splitting any individual text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes in its ``text`` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"], target_bytes)
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts; the words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE_BYTES, lower: bool = False
    ) -> Words:
        """Split binary texts on ``separators``, which must include a space; ``lower`` lowercases ASCII only."""
        data = b" ".join([b"", *texts.to_pylist(), b""])
        if lower:
            data = data.lower()
        in_word = _bytes_not_in(data, separators)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[0::2], boundaries[1::2]
        values = to_binary_array(
            sizes_to_offsets(ends - starts), data.translate(None, separators)
        )
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(values, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary words."""
        return (
            pc.index_in(self.values, vocabulary.cast(pa.large_binary()))
            .fill_null(len(vocabulary))
            .to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        dictionary, word_ids = self.numbered()
        distinct_words = dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(dictionary)
        )[word_ids]

    def where(self, mask: np.ndarray) -> Words:
        """Filter the words by a boolean mask."""
        return Words(self.values.filter(mask), sizes_to_offsets(mask)[self.offsets])

    def squeezed(self, table: bytes, collapsible_bytes: bytes) -> Words:
        """Translate each word with ``table``, then collapse repeats of any byte in ``collapsible_bytes`` to one."""
        byte_offsets = sizes_to_offsets(pc.binary_length(self.values).to_numpy())
        data = (
            self.values.buffers()[2].to_pybytes()[: byte_offsets[-1]].translate(table)
        )
        values = np.frombuffer(data, np.uint8)
        keep_mask = _bytes_not_in(data, collapsible_bytes).copy()
        keep_mask[1:] |= values[1:] != values[:-1]
        keep_mask[byte_offsets[:-1]] = True
        return Words(
            to_binary_array(
                sizes_to_offsets(keep_mask)[byte_offsets], values[keep_mask]
            ),
            self.offsets,
        )

    def joined(self) -> pa.LargeBinaryArray:
        """Join each text's words with single spaces."""
        space = pa.scalar(b" ", pa.large_binary())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.offsets, self.values), space
        )


def _bytes_not_in(data: bytes, excluded: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(value not in excluded for value in range(256))), np.bool_
    )
