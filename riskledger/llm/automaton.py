"""Compile byte regexes into minimal deterministic finite automata (DFAs).

Patterns may use literals, escapes, character classes, groups, ``|`` and greedy quantifiers. They are
combined into one Glushkov position automaton, converted to a DFA by subset construction and minimised
with Moore's partition refinement algorithm.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate
from operator import getitem, itemgetter
from typing import NamedTuple

import numpy as np

from riskledger.llm.words import bytes_matching

QUANTIFIER = re.compile(rb"[?*+]|\{(\d+)(,?)(\d*)\}")
REGEX_TOKEN = re.compile(
    rb"\(\?:|\[(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+,?\d*\}|.", re.DOTALL
)
UNSUPPORTED_SYNTAX = re.compile(rb"[\^$?*+]|\\[bBAZ1-9]")
MAX_STATES = 50_000


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0.

    Attributes:
        transitions: Transition table, indexed by state and input byte.
        accepts: Whether a state accepts a pattern, indexed by state and pattern.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def accepting_places(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Scan ``data`` in one pass and return the accepting byte offsets and their pattern indices."""
        visited = map(
            itemgetter(256), accumulate(data, getitem, initial=self._linked[0])
        )
        states = np.fromiter(visited, np.int32, len(data) + 1)
        offsets = np.flatnonzero(self._accepts_any[states])
        rows, pattern_ids = np.nonzero(self.accepts[states[offsets]])
        return offsets[rows], pattern_ids

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches beginning at ``start``, in ascending order."""
        state = 0
        ends = [start] if self._accepts_any[0] else []
        for offset in range(start, len(data)):
            state = self.transitions[state, data[offset]]
            if self._accepts_any[state]:
                ends.append(offset + 1)
            elif self._is_trap[state]:
                break
        return ends

    @cached_property
    def _accepts_any(self) -> np.ndarray:
        return self.accepts.any(axis=1)

    @cached_property
    def _is_trap(self) -> np.ndarray:
        return (self.transitions == np.arange(len(self.transitions))[:, None]).all(
            axis=1
        )

    @cached_property
    def _linked(self) -> list[list]:
        """Transition rows that reference their target rows directly, so the scan loop runs no Python bytecode."""
        rows: list[list] = [[] for _ in self.transitions]
        for state, targets in enumerate(self.transitions.tolist()):
            rows[state] += [*map(rows.__getitem__, targets), state]
        return rows


def compile_patterns(
    patterns: Sequence[re.Pattern[bytes]], find_starts: bool = False
) -> Automaton:
    """Compile patterns into a single DFA anchored at the start of the input.

    With ``find_starts``, the DFA scans reversed input instead and accepts wherever a match begins.
    """
    nfa = _PositionAutomaton(backwards=find_starts)
    fragments = [nfa.parse(pattern) for pattern in patterns]
    start_positions = frozenset().union(*(frag.first for frag in fragments))

    positions_by_byte = [
        frozenset(p for p, charset in enumerate(nfa.bytes) if byte in charset)
        for byte in range(256)
    ]
    byte_classes = list(dict.fromkeys(positions_by_byte))
    # Each DFA state holds the candidate NFA positions for the next byte and an accept flag per pattern.
    states = [(start_positions, tuple(frag.optional for frag in fragments))]
    state_ids, table = {states[0]: 0}, []
    for candidates, _ in states:
        table.append([])
        for byte_class in byte_classes:
            matched = candidates & byte_class
            follow_set = (start_positions if find_starts else frozenset()).union(
                *(nfa.follow[p] for p in matched)
            )
            state = follow_set, tuple(
                bool(matched & frag.last) or (find_starts and frag.optional)
                for frag in fragments
            )
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            table[-1].append(state_ids[state])
        if len(states) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )

    transitions, accepts = _minimise_dfa(
        np.array(table), np.array([accepted for _, accepted in states], np.bool_)
    )
    return Automaton(
        transitions[
            :, [byte_classes.index(positions) for positions in positions_by_byte]
        ],
        accepts,
    )


def _minimise_dfa(
    table: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states by partition refinement."""
    signatures, block_count = accepts, 0
    while True:
        _, first_states, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == block_count:
            break
        signatures = np.column_stack([blocks, blocks[table]])
        block_count = len(first_states)
    # Renumber blocks by their first state so the start state remains 0.
    state_ids = np.argsort(np.argsort(first_states))
    representatives = np.sort(first_states)
    return (
        state_ids[blocks[table[representatives]]].astype(np.int32),
        accepts[representatives],
    )


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _PositionAutomaton:
    """A Glushkov NFA that stores the matching bytes and follow set for each pattern position."""

    def __init__(self, backwards: bool) -> None:
        self.bytes: list[bytes] = []
        self.follow: list[set[int]] = []
        self._backwards = backwards

    def parse(self, pattern: re.Pattern[bytes]) -> _Fragment:
        return self._alternatives(
            deque(REGEX_TOKEN.findall(pattern.pattern)), pattern.flags
        )

    def _alternatives(self, tokens: deque[bytes], flags: int) -> _Fragment:
        frag = _Fragment()
        while tokens and tokens[0] not in (b"|", b")"):
            frag = self._chain(frag, self._repeated(tokens, flags))
        if tokens and tokens.popleft() == b"|":
            other = self._alternatives(tokens, flags)
            return _Fragment(
                frag.first | other.first,
                frag.last | other.last,
                frag.optional or other.optional,
            )
        return frag

    def _repeated(self, tokens: deque[bytes], flags: int) -> _Fragment:
        saved_tokens = tokens.copy()
        frag = self._atom(tokens, flags)
        if not tokens or not QUANTIFIER.fullmatch(tokens[0]):
            return frag
        min_count, max_count = _parse_quantifier(tokens.popleft())
        copies = [
            frag,
            *(
                self._atom(saved_tokens.copy(), flags)
                for _ in range((max_count or min_count) - 1)
            ),
        ][:max_count]
        if max_count is None:
            self._chain(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._chain, copies, _Fragment())

    def _atom(self, tokens: deque[bytes], flags: int) -> _Fragment:
        token = tokens.popleft()
        if token in (b"(", b"(?:"):
            return self._alternatives(tokens, flags)
        if UNSUPPORTED_SYNTAX.fullmatch(token):
            raise ValueError(
                "anchors, look-arounds, back-references and lazy quantifiers aren't supported"
            )
        position = frozenset([len(self.bytes)])
        self.bytes.append(bytes_matching(token, flags))
        self.follow.append(set())
        return _Fragment(position, position, optional=False)

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self._backwards:
            left, right = right, left
        for position in left.last:
            self.follow[position] |= right.first
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _Fragment(first, last, left.optional and right.optional)


def _parse_quantifier(quantifier: bytes) -> tuple[int, int | None]:
    min_count, is_range, max_count = QUANTIFIER.fullmatch(quantifier).groups()
    if min_count is None:
        return {b"?": (0, 1), b"*": (0, None), b"+": (1, None)}[quantifier]
    if not is_range:
        return int(min_count), int(min_count)
    return int(min_count), int(max_count) if max_count else None
