"""Tokenizer state machines: a BPE encoder from bytes to tokens, and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA", 2024). The merges therefore define a nondeterministic transducer that guesses token boundaries
and validates each adjacent pair. Subset construction with delayed output makes it deterministic.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Hashable, Mapping
from functools import reduce
from itertools import accumulate, repeat
from operator import add, and_, or_
from typing import Any

# A cache is cleared when it reaches this size, which keeps the transducer under about 150 MB.
TABLE_SIZE = 600_000
# Sentinel rank for a pair with no merge rule; larger than any 32-bit token id.
NO_MERGE = 1 << 32

Tokens = tuple[bytes, ...]
# Token boundaries as a bitmask, far smaller than the tokens themselves: bit i is set if a token ends at byte i.
BoundaryMask = int


class LazyCache(dict):
    """A size-bounded cache that computes each entry on first access."""

    def __init__(self, loader: Callable[[Any], Any], size: int) -> None:
        self._compute, self._size = loader, size

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._size:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class MergeTransducer:
    """A deterministic transducer from bytes to BPE token ids, with lazily built arcs.

    A state is identified by the bytes read but not yet emitted. It represents a set of candidate paths,
    one for each offset at which the unfinished token may start. An arc emits the tokens common to all
    candidates, so lookahead is bounded by the vocabulary regardless of input length.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], table_size: int = TABLE_SIZE
    ) -> None:
        self._ranks = ranks
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._arcs = LazyCache(self._build_arc, table_size)
        self._paths = LazyCache(self._find_path, table_size // 2)
        self._junctions = LazyCache(self._merge, table_size // 4 + 1)
        self._outputs = LazyCache(self._pack, table_size // 4 + 1)

    def encode(self, piece: bytes) -> bytes:
        """Return the token ids of one piece of text as little-endian unsigned 32-bit integers."""
        if piece in self._ranks:
            return self._outputs[(piece,)][1]
        arcs, output, start = self._arcs, [], 0
        for end in range(1, len(piece) + 1):
            length, ids = arcs[piece[start:end]]
            if length:
                start += length
                output.append(ids)
        output.append(self.packed_ids(self.final_tokens(piece[start:])))
        return b"".join(output)

    def certain_tokens(self, pending: bytes) -> Tokens:
        """Determinise one arc and return its output tokens; ``pending`` is the state's bytes plus the input byte."""
        paths = [
            self._paths[pending[:start]]
            for start in range(len(pending))
            if pending[start:] in self._prefixes
        ]
        return _split_at_boundaries(pending, _common_prefix_boundaries(paths))

    def final_tokens(self, pending: bytes) -> Tokens:
        """Return the tokens a state emits at end of input."""
        return _split_at_boundaries(pending, self._paths[pending])

    def packed_ids(self, tokens: Tokens) -> bytes:
        """Return the token ids packed as little-endian unsigned 32-bit integers."""
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def longest_lookahead(self) -> int:
        """Return the maximum number of pending bytes across all cached arcs."""
        return max(map(len, self._arcs), default=0)

    def _build_arc(self, pending: bytes) -> tuple[int, bytes]:
        return self._outputs[self.certain_tokens(pending)]

    def _find_path(self, data: bytes) -> BoundaryMask:
        """Find the nondeterministic transducer's unique path that consumes ``data`` and ends on a token boundary."""
        for start in range(len(data)):
            if data[start:] in self._ranks:
                prefix_path = self._paths[data[:start]]
                path = prefix_path | 1 << (len(data) - 1)
                previous_start = (
                    (prefix_path ^ 1 << (start - 1)).bit_length() if start else 0
                )
                if self._junctions[data[previous_start:]] == path >> previous_start:
                    return path
        return 0

    def _merge(self, data: bytes) -> BoundaryMask:
        """Return the BPE boundaries for the bytes of one or two tokens; a pair is valid if BPE reproduces it."""
        get_rank = self._ranks.get
        parts = [data[index : index + 1] for index in range(len(data))]
        ranks = [*map(get_rank, map(add, parts, parts[1:]), repeat(NO_MERGE)), NO_MERGE]
        while (min_rank := min(ranks)) != NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] = merged = parts[index] + parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + merged, NO_MERGE)
            if index + 1 < len(parts):
                ranks[index] = get_rank(merged + parts[index + 1], NO_MERGE)
        return sum(1 << (end - 1) for end in accumulate(map(len, parts)))

    def _pack(self, tokens: Tokens) -> tuple[int, bytes]:
        """Return the total byte length of the tokens and their packed ids."""
        return sum(map(len, tokens)), self.packed_ids(tokens)


def _common_prefix_boundaries(paths: list[BoundaryMask]) -> BoundaryMask:
    common_bits = reduce(and_, paths)
    differing_bits = reduce(or_, paths) ^ common_bits
    return common_bits & ((differing_bits & -differing_bits) - 1)


def _split_at_boundaries(data: bytes, boundaries: BoundaryMask) -> Tokens:
    tokens = []
    while boundaries:
        length = (boundaries & -boundaries).bit_length()
        tokens.append(data[:length])
        data = data[length:]
        boundaries = boundaries >> length
    return tuple(tokens)


# A UTF-8 decoder state is the sequence of byte ranges needed to complete a character (Unicode, table 3-7).
CONTINUATION_BYTES = range(0x80, 0xC0)
CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE0, 0xF0), (CONTINUATION_BYTES, CONTINUATION_BYTES)),
    0xE0: (range(0xA0, 0xC0), CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), CONTINUATION_BYTES),
    **dict.fromkeys(
        range(0xF0, 0xF5), (CONTINUATION_BYTES, CONTINUATION_BYTES, CONTINUATION_BYTES)
    ),
    0xF0: (range(0x90, 0xC0), CONTINUATION_BYTES, CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), CONTINUATION_BYTES, CONTINUATION_BYTES),
}


class Utf8StreamDecoder:
    """Decode UTF-8 incrementally, buffering a partial character until it is complete.

    Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode the next ``chunk``, buffering any incomplete trailing character."""
        data = self._held + chunk
        expected: tuple[range, ...] = ()
        partial_length = 0
        # A lead byte resets the state machine, so the last three bytes determine its final state.
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                partial_length = partial_length + 1
            else:
                expected = CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                partial_length = 1
        complete_length = len(data) - partial_length if expected else len(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer at end of stream; an incomplete character becomes U+FFFD."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
