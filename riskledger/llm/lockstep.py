"""Run the merge transducer over a batch of text pieces, advancing each by one byte per vectorised step."""

from __future__ import annotations

from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskledger.llm.arrays import unpack_binary_array, expand_ranges, sizes_to_offsets
from riskledger.llm.transducer import TABLE_SIZE, MergeTransducer

# Each step has a fixed cost even when few pieces are still active, so longer pieces are encoded individually.
MAX_LOCKSTEP_BYTES = 256
# End-of-piece input symbol, whose arc flushes any pending bytes.
END_SYMBOL = 256
SYMBOL_BITS = 9
OUTPUT_BITS = 32
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
NO_ARC = -1
# Maximum fraction of occupied hash table slots; probe sequences get long above it.
MAX_LOAD_FACTOR = 0.6


class LockstepEncoder:
    """Encode arrays of pieces, caching at most ``table_size`` arcs between calls."""

    def __init__(
        self, ranks: Mapping[bytes, int], table_size: int = TABLE_SIZE
    ) -> None:
        self._transducer = MergeTransducer(ranks, table_size)
        self._table_size = table_size
        self._table = _TransitionTable(self._transducer, table_size)
        self._tokens = pa.array(ranks, pa.large_binary())
        self._ids = np.fromiter(ranks.values(), np.uint32, len(ranks)).view(np.int32)

    def encode(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids of each piece; a piece found in the vocabulary is a single token."""
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = dict_encoded.dictionary
        vocab_indices = (
            pc.index_in(unique_pieces, self._tokens).fill_null(-1).to_numpy()
        )
        is_long = pc.binary_length(unique_pieces).to_numpy() > MAX_LOCKSTEP_BYTES
        single_token_indices, short_indices, long_indices = map(
            np.flatnonzero,
            (
                vocab_indices >= 0,
                (vocab_indices < 0) & ~is_long,
                (vocab_indices < 0) & is_long,
            ),
        )

        long_encodings = [
            self._transducer.encode(piece)
            for piece in unique_pieces.take(long_indices).to_pylist()
        ]
        token_lists = [
            _to_list_array(
                np.arange(len(single_token_indices) + 1),
                self._ids[vocab_indices[single_token_indices]],
            ),
            self._table.run(unique_pieces.take(short_indices)),
            _to_list_array(
                sizes_to_offsets([len(ids) // 4 for ids in long_encodings]),
                np.frombuffer(b"".join(long_encodings), "<i4"),
            ),
        ]
        if self._table.arc_count > self._table_size:
            self._table = _TransitionTable(self._transducer, self._table_size)
        inverse_permutation = np.argsort(
            np.concatenate([single_token_indices, short_indices, long_indices]),
            kind="stable",
        )
        return pa.concat_arrays(token_lists).take(
            inverse_permutation[dict_encoded.indices.to_numpy()]
        )


class _ArcHashTable:
    """An open-addressing hash table from arc labels to moves, stored in two parallel arrays."""

    def __init__(self) -> None:
        self.count = 0
        self._allocate()

    def moves(self, labels: np.ndarray) -> np.ndarray:
        """Return each label's move, or `NO_ARC` if the label is missing."""
        return self._moves[self._slots(labels)]

    def add(self, labels: np.ndarray, moves: np.ndarray) -> None:
        """Insert labels and their moves. Labels must be distinct and not already in the table."""
        self.count += len(labels)
        if self.count > MAX_LOAD_FACTOR * len(self._labels):
            is_occupied = self._labels != NO_ARC
            labels = np.append(self._labels[is_occupied], labels)
            moves = np.append(self._moves[is_occupied], moves)
            self._allocate()
        while len(labels):
            slots = self._slots(labels)
            # Several labels may collide on one slot; those not inserted probe again.
            self._labels[slots] = labels
            is_inserted = self._labels[slots] == labels
            self._moves[slots[is_inserted]] = moves[is_inserted]
            labels = labels[~is_inserted]
            moves = moves[~is_inserted]

    def _allocate(self) -> None:
        self._slot_bits = int(self.count / MAX_LOAD_FACTOR + 1).bit_length()
        self._labels, self._moves = np.full((2, 1 << self._slot_bits), NO_ARC)

    def _slots(self, labels: np.ndarray) -> np.ndarray:
        """Return the slot that holds each label, or the first empty slot in its probe sequence."""
        slots = (
            labels.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        unresolved = np.flatnonzero(self._labels[slots] != labels)
        step = 0
        while len(unresolved := unresolved[self._labels[slots[unresolved]] != NO_ARC]):
            step += 1
            slots[unresolved] = next_slots = (slots[unresolved] + step) & (
                len(self._labels) - 1
            )
            unresolved = unresolved[self._labels[next_slots] != labels[unresolved]]
        return slots


class _TransitionTable:
    """A cache of lazily determinised arcs, with integer state and output ids so they can be stored in arrays.

    An arc's *label* packs its state and input symbol; its *move* packs the next state and the output.
    """

    def __init__(self, transducer: MergeTransducer, expected_arcs: int) -> None:
        self._transducer = transducer
        self._arcs = _ArcHashTable()
        self._recent_states = array("i", [0]) * (2 * expected_arcs + 1)
        # State 0 has no pending bytes, and output 0 has no token ids.
        self._pending_bytes = bytearray()
        self._pending_offsets = array("q", [0, 0])
        self._output_ids = bytearray()
        self._output_offsets = array("q", [0, 0])

    @property
    def arc_count(self) -> int:
        return self._arcs.count

    def run(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Consume each piece's bytes and `END_SYMBOL` from the start state, and return the emitted token ids."""
        offsets, data = unpack_binary_array(pieces)
        symbols = np.insert(data.astype(np.int16), offsets[1:], END_SYMBOL)
        symbol_offsets = offsets + np.arange(len(offsets))
        outputs = np.zeros(len(symbols), np.int64)
        positions = symbol_offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions):
            current_symbols = symbols[positions]
            moves = self._follow(states << SYMBOL_BITS | current_symbols)
            outputs[positions] = moves & ((1 << OUTPUT_BITS) - 1)
            is_active = current_symbols != END_SYMBOL
            positions = positions[is_active] + 1
            states = moves[is_active] >> OUTPUT_BITS

        output_positions = np.flatnonzero(outputs)
        emitted = outputs[output_positions]
        output_offsets = np.frombuffer(self._output_offsets, np.int64)
        sizes = output_offsets[emitted + 1] - output_offsets[emitted]
        ids = np.frombuffer(self._output_ids, "<i4")[
            expand_ranges(output_offsets[emitted], sizes)
        ]
        return _to_list_array(
            sizes_to_offsets(sizes)[np.searchsorted(output_positions, symbol_offsets)],
            ids,
        )

    def _follow(self, labels: np.ndarray) -> np.ndarray:
        moves = self._arcs.moves(labels)
        cache_misses = np.flatnonzero(moves == NO_ARC)
        if len(cache_misses):
            new_labels, inverse_indices = np.unique(
                labels[cache_misses], return_inverse=True
            )
            new_moves = np.fromiter(
                map(self._build_move, new_labels.tolist()), np.int64, len(new_labels)
            )
            self._arcs.add(new_labels, new_moves)
            moves[cache_misses] = new_moves[inverse_indices]
        return moves

    def _build_move(self, label: int) -> int:
        state, symbol = divmod(label, 1 << SYMBOL_BITS)
        if symbol == END_SYMBOL:
            tokens = self._transducer.final_tokens(self._pending(state))
            pending = b""
        else:
            buffer = self._pending(state) + symbol.to_bytes()
            tokens = self._transducer.certain_tokens(buffer)
            pending = buffer[sum(map(len, tokens)) :]
        move = self._state(pending) << OUTPUT_BITS
        if tokens:
            move |= len(self._output_offsets) - 1
            self._output_ids += self._transducer.packed_ids(tokens)
            self._output_offsets.append(len(self._output_ids) // 4)
        return move

    def _pending(self, state: int) -> bytes:
        return bytes(
            self._pending_bytes[
                self._pending_offsets[state] : self._pending_offsets[state + 1]
            ]
        )

    def _state(self, pending: bytes) -> int:
        """Get or assign a state id. A state evicted by a collision gets a new id, which only duplicates some arcs."""
        slot = hash(pending) % len(self._recent_states)
        if self._pending(self._recent_states[slot]) != pending:
            self._recent_states[slot] = len(self._pending_offsets) - 1
            self._pending_bytes += pending
            self._pending_offsets.append(len(self._pending_bytes))
        return self._recent_states[slot]


def _to_list_array(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
