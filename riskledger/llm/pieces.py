"""Pre-tokenize text into independently encoded pieces, using Unicode 16 character classes.

Each Unicode release adds letters and numbers, and the ``regex`` package picks them up. Token ids must be
stable across versions of that package, and tiktoken uses Unicode 16, so later additions count as unassigned.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import regex

from riskledger.llm.arrays import to_binary_array, sizes_to_offsets
from riskledger.llm.words import Words

# Matches contractions, words, numbers, symbols and whitespace; tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The contraction suffixes and character classes used by SPLIT_PATTERN.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SYMBOL, LETTER, NUMBER, BLANK = range(4)
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", BLANK: r"\s+"}

# Letters and numbers assigned after Unicode 16.0.
NEWER_UNICODE_LETTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
NEWER_UNICODE_NUMBERS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"
NEWER_UNICODE_PATTERN = re.compile(f"[{NEWER_UNICODE_LETTERS}{NEWER_UNICODE_NUMBERS}]")
# The UTF-8 bytes of the characters below U+0540, a range with no newer additions.
BYTES_BELOW_NEWER_UNICODE = bytes(range(0xD5))
NONCHARACTER = "\uffff"


class PreTokenizer:
    """Split binary texts into the matches of a pattern; invalid UTF-8 is replaced with U+FFFD.

    Match boundaries of `SPLIT_PATTERN` depend only on neighbouring characters, so they are found with
    vectorised operations. Any other pattern falls back to regex matching on each text.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        self._classes = character_classes() if pattern == SPLIT_PATTERN else None

    def split(self, texts: pa.Array) -> Words:
        """Return the pieces of each text, in order."""
        if self._classes is None:
            matches = [split_pieces(text, self._pattern) for text in texts.to_pylist()]
            piece_lists = pa.array(matches, pa.large_list(pa.large_binary()))
            return Words(piece_lists.flatten(), piece_lists.offsets.to_numpy())

        decoded_texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        concatenated = "".join(decoded_texts)
        text_offsets = sizes_to_offsets([len(text) for text in decoded_texts])
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        starts = np.flatnonzero(
            _mark_piece_starts(
                code_points, self._classes.take(code_points), text_offsets
            )
        )
        # A sentinel character provides the final end offset. Every non-continuation byte starts a character.
        data = np.frombuffer(concatenated.encode() + b" ", np.uint8)
        byte_starts = np.flatnonzero(data & 0xC0 != 0x80)[starts]
        return Words(
            to_binary_array(byte_starts, data), np.searchsorted(starts, text_offsets)
        )


def character_classes() -> np.ndarray:
    """Return the character class of every code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = NEWER_UNICODE_PATTERN.sub(
        NONCHARACTER, code_points.tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(code_points), SYMBOL, np.uint8)
    for char_class, pattern in CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def split_pieces(utf8: bytes, pattern: regex.Pattern) -> list[str]:
    """Return all matches of a pattern with no capture groups; invalid UTF-8 is replaced with U+FFFD."""
    text = utf8.decode(errors="replace")
    if utf8.translate(None, BYTES_BELOW_NEWER_UNICODE) and NEWER_UNICODE_PATTERN.search(
        "".join(set(text))
    ):
        return [
            text[slice(*match.span())]
            for match in pattern.finditer(NEWER_UNICODE_PATTERN.sub(NONCHARACTER, text))
        ]
    return pattern.findall(text, concurrent=False)


def _mark_piece_starts(
    code_points: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of `SPLIT_PATTERN` match starts in concatenated texts, plus the end of the last match."""
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_piece_start = is_text_start.copy()
    is_whitespace = classes == BLANK
    # A run of one character class forms a piece, including an optional leading space.
    is_piece_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last character of a whitespace run starts a new piece unless the run ends the text.
    is_piece_start[:-2] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            candidates = candidates[~is_text_start[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        is_piece_start[candidates + 1], is_piece_start[candidates + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_piece_start
