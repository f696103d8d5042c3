"""Test that the BPE tokenizer matches tiktoken and round-trips losslessly."""

from __future__ import annotations

import random
import struct
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sha2, unhex

from riskledger.llm import bpe, queries
from riskledger.llm.lockstep import MAX_LOCKSTEP_BYTES, LockstepEncoder
from riskledger.llm.pieces import (
    BLANK,
    LETTER,
    NUMBER,
    PreTokenizer,
    character_classes,
    split_pieces,
)
from riskledger.llm.transducer import MergeTransducer, Utf8StreamDecoder
from riskledger.small_tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    sha256,
    read_documents,
)

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}
# Text fragments that exercise the split pattern's boundaries, plus two deliberately invalid UTF-8 sequences.
EDGE_CASE_FRAGMENTS = [
    *"'''   \n\x1c\x85\u3000stmdrevlSé語1²!€\u0558😀",
    "re",
    "ve",
    "ll",
]
BYTE_FRAGMENTS = [*map(str.encode, EDGE_CASE_FRAGMENTS), b"\xff", b"\xe2\x82"]


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_reference_encoder(tokenizer.ranks)


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, tokenizer, expected_ids):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "I'll pay  1,250.00€\n\n  <|endoftext|> it's   "),
        (2, "нет " + "." * 999),
    ]
    docs = documents(spark, rows)
    expected = Counter(
        (doc_id, tuple(expected_ids(text or "")), text or "", "theirs")
        for doc_id, text in rows
    )
    for result in (
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        bpe.round_trip(docs, tokenizer),
    ):
        assert (
            collect_multiset(result, "doc_id", "token_ids", "decoded", "salt")
            == expected
        )


@pytest.mark.parametrize(
    ("character_class", "kind"),
    [(r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)],
)
def test_character_classes_match_tiktoken(character_class, kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "test",
        pat_str=character_class,
        mergeable_ranks=SINGLE_BYTE_RANKS,
        special_tokens={},
    )
    expected_chars = bytes(reference.encode_ordinary(all_chars)).decode()
    assert set(split_pieces(all_chars.encode(), regex.compile(character_class))) == set(
        expected_chars
    )
    assert set(map(chr, np.flatnonzero(character_classes() == kind))) == set(
        expected_chars
    )


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=10).map(b"".join), max_size=5
    )
)
def test_batch_split_matches_per_text_regex_split(splitter, texts):
    pieces = splitter.split(pa.array(texts, pa.binary()))
    actual = [
        pieces.values[start:end].cast(pa.large_string()).to_pylist()
        for start, end in pairwise(pieces.offsets)
    ]
    assert actual == [
        split_pieces(text, regex.compile(bpe.SPLIT_PATTERN)) for text in texts
    ]


def test_supports_custom_split_pattern(spark, tokenizer):
    pattern = r"\p{N}{1,3}|\P{N}+"
    texts = ["it's 1234567 €", "", "  two\n\nlines "]
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    result = bpe.round_trip(
        documents(spark, enumerate(texts)), bpe.Tokenizer(tokenizer.ranks, pattern)
    )
    assert collect_multiset(result, "decoded", "token_ids") == Counter(
        (text, tuple(reference.encode_ordinary(text))) for text in texts
    )


def test_letters_and_numbers_from_newer_unicode_versions_are_split_as_symbols(
    spark, tokenizer, expected_ids
):
    texts = [
        f"the{char}'s {char}{char}'ll 12{char}'d ({char})"
        for char in "\u0558\ua7ce\U00011de0\U000323b0"
    ]
    result = bpe.round_trip(documents(spark, enumerate(texts)), tokenizer)
    assert collect_multiset(result, "decoded", "token_ids") == Counter(
        (text, tuple(expected_ids(text))) for text in texts
    )


def test_report_digests(spark, small_tables, expected_ids):
    expected = Counter(
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256(pack_token_ids(ids)),
            sha256(text),
        )
        for doc_id, text in read_documents(spark, small_tables)
    )
    assert (
        collect_multiset(queries.token_round_trip(spark, small_tables), "*") == expected
    )


def test_empty_table(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_unknown_ids_and_invalid_utf8_become_replacement_characters(spark):
    tokenizer = bpe.Tokenizer(SINGLE_BYTE_RANKS)
    # These token ids and bytes are deliberately invalid.
    invalid_ids = create_small_dataframe(
        spark, [(None,), ([65, None, 999, 0xC3],)], "token_ids array<int>"
    )
    assert collect_multiset(bpe.decode(invalid_ids, tokenizer), "decoded") == Counter(
        [("",), ("A���",)]
    )
    invalid_utf8 = spark.range(1).select(
        unhex(lit("41FF")).cast("string").alias("text")
    )
    assert bpe.encode(invalid_utf8, tokenizer).select("token_ids").first()[0] == [
        *"A�".encode()
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", min_size=1, max_size=40),
)
def test_transducer_matches_tiktoken_with_arbitrary_ranks_and_small_table_size(
    tokens, piece
):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    assert MergeTransducer(ranks, table_size=64).encode(
        piece.encode()
    ) == pack_token_ids(build_reference_encoder(ranks)(piece))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.lists(st.text("abc", min_size=1, max_size=40)),
    st.sampled_from([4, 4096]),
)
def test_lockstep_encoder_matches_tiktoken_with_arbitrary_ranks_and_small_table_size(
    tokens, pieces, table_size
):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + 7 * i for i, token in enumerate(tokens)
    }
    encoder = LockstepEncoder(ranks, table_size)
    reference_encoder = build_reference_encoder(ranks)
    for batch in (pieces, ["cab" * MAX_LOCKSTEP_BYTES, *pieces[::-1], *pieces]):
        assert encoder.encode(pa.array(batch, pa.large_binary())).to_pylist() == [
            *map(reference_encoder, batch)
        ]


def test_text_spanning_multiple_slices_round_trips(spark, tokenizer, expected_ids):
    text = " ".join(f"wörd{i % 977}'s €" for i in range(200_000))
    result = bpe.round_trip(documents(spark, [(1, text)]), tokenizer)
    digests = result.select("ids_sha256", sha2("decoded", 256)).first()
    assert tuple(digests) == (sha256(pack_token_ids(expected_ids(text))), sha256(text))


def test_transition_memory_is_bounded_for_many_distinct_words(tokenizer, expected_ids):
    # Build synthetic words by concatenating two tokens each.
    subwords = [
        token for token in tokenizer.ranks if token.isalpha() and len(token) > 1
    ][:2_000]
    choose = random.Random(0).choice
    words = [choose(subwords) + choose(subwords) for _ in range(10_000)]
    encoder = LockstepEncoder(tokenizer.ranks)
    pieces = pa.array(words, pa.large_binary())
    encoder.encode(pieces[:1])
    tracemalloc.start()
    try:
        token_ids = encoder.encode(pieces)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert token_ids.to_pylist() == [expected_ids(word.decode()) for word in words]
    assert retained_bytes < 700 * len(words)


def test_lookahead_does_not_grow_with_input_length(tokenizer):
    transducer = MergeTransducer(tokenizer.ranks)
    for piece in (b"a" * 50_000, b"ha" * 50_000, b"." * 50_000):
        transducer.encode(piece)
    assert transducer.longest_lookahead() < 100


@given(
    st.lists(
        st.one_of(st.binary(max_size=2), st.characters(codec="utf-8").map(str.encode))
    ),
    st.integers(1, 4),
)
def test_streaming_decode_matches_one_shot_decode(fragments, chunk_size):
    data = b"".join(fragments)
    decoder = Utf8StreamDecoder()
    text = (
        "".join(
            decoder.feed(data[i : i + chunk_size])
            for i in range(0, len(data), chunk_size)
        )
        + decoder.close()
    )
    assert text == data.decode(errors="replace")


def test_multibyte_character_is_emitted_on_its_last_byte():
    id_to_token = {rank: token for token, rank in SINGLE_BYTE_RANKS.items()}
    assert list(
        bpe.decode_stream([[value] for value in "a€".encode()], id_to_token)
    ) == ["a", "", "", "€", ""]
