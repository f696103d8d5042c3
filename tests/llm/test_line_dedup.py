"""Test line deduplication and its suffix array against a brute-force comparison of all suffixes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from riskledger.llm import queries
from riskledger.llm.line_dedup import remove_repeated_lines
from riskledger.llm.suffix_array import SuffixArray
from riskledger.small_tables import create_small_dataframe
from tests.llm.corpora import collect_multiset, documents, read_documents

BOILERPLATE_LINE = "All rights are reserved by nobody."


def longest_previous_factors(sequences):
    seen_suffixes = defaultdict(list)
    for doc_id, sequence in sorted(sequences.items()):
        for position, symbol in enumerate(sequence):
            suffix = sequence[position:]
            if seen_suffixes[symbol]:
                yield doc_id, position, max(
                    len(commonprefix([suffix, other]))
                    for other in seen_suffixes[symbol]
                )
            seen_suffixes[symbol].append(suffix)


def expected_texts(rows, min_lines, min_chars):
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in rows}
    removed_positions = defaultdict(set)
    for doc_id, start, length in longest_previous_factors(lines_by_doc):
        if (
            length >= min_lines
            and len("".join(lines_by_doc[doc_id][start : start + length])) >= min_chars
        ):
            removed_positions[doc_id].update(range(start, start + length))
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line
            for pos, line in enumerate(lines)
            if pos not in removed_positions[doc_id]
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.usefixtures("as_at_scale")
def test_suffix_ranks_and_longest_previous_factors_match_reference(spark):
    rng = random.Random(1)
    sequences = {
        doc_no: rng.choices([-(2**62), 5, 2**62], k=rng.randrange(1, 12))
        for doc_no in range(40)
    }
    sequences |= {40: sequences[7], 41: [5] * 11}
    rows = [
        (doc_no, 0, pos, symbol, 0)
        for doc_no, sequence in sequences.items()
        for pos, symbol in enumerate(sequence)
    ]
    symbols = create_small_dataframe(
        spark, rows, "doc_no long, text_hash long, position int, high long, low long"
    )
    suffix_array = SuffixArray.build(symbols, largest_sorted_tie=20)

    sorted_suffixes = sorted(sequences[doc_no][pos:] for doc_no, _, pos, _, _ in rows)
    expected_ranks = Counter(
        (doc_no, pos, sorted_suffixes.index(sequences[doc_no][pos:]))
        for doc_no, _, pos, _, _ in rows
    )
    assert (
        collect_multiset(suffix_array.suffixes, "doc_no", "position", "rank")
        == expected_ranks
    )
    factors = collect_multiset(
        suffix_array.longest_previous_factors(), "doc_no", "position", "length"
    )
    assert factors == Counter(longest_previous_factors(sequences))


def test_short_lines_are_removed_only_within_long_repeated_spans(spark):
    rows = [
        (1, "aa\nbb\ncc\ndd"),
        (2, "bb\nx\naa\nbb\ny\nbb\ncc\ndd"),
        (3, "\n\n\n\n"),
        (4, "long line\nlong line"),
    ]
    deduplicated = remove_repeated_lines(
        documents(spark, rows), min_lines=2, min_chars=5
    )
    assert collect_multiset(
        deduplicated, "doc_id", "n_lines", "n_removed", "kept_text"
    ) == Counter(expected_texts(rows, 2, 5))
    assert deduplicated.where("doc_id = 2").first().kept_text == "bb\nx\naa\nbb\ny"


def test_short_footer_is_kept_only_in_first_document(spark):
    rows = [(i, f"title {i}\n\nbody {i}\nTop") for i in range(30)] + [(30, "}\nown\n}")]
    expected = [
        rows[0],
        *((i, f"title {i}\n\nbody {i}") for i in range(1, 30)),
        (30, "}\nown"),
    ]
    assert collect_multiset(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "kept_text"
    ) == Counter(expected)


def test_edge_case_rows(spark):
    unique_text = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        ((1, f"{BOILERPLATE_LINE}\nfirst"), f"{BOILERPLATE_LINE}\nfirst"),
        ((1, f"{BOILERPLATE_LINE}\nfirst"), f"{BOILERPLATE_LINE}\nfirst"),
        ((None, f"last\n{BOILERPLATE_LINE}"), "last"),
        ((2, None), ""),
        ((3, ""), ""),
        ((4, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\nü"), "ü"),
        ((4, f"{unique_text}\n{BOILERPLATE_LINE}"), unique_text),
    ]
    deduplicated = remove_repeated_lines(documents(spark, [row for row, _ in cases]))
    expected = Counter((*row, kept_text, "theirs") for row, kept_text in cases)
    assert (
        collect_multiset(deduplicated, "doc_id", "text", "kept_text", "rank")
        == expected
    )


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_report_matches_reference(spark, small_tables):
    expected = Counter(expected_texts(read_documents(spark, small_tables), 1, 1))
    assert any(row[2] for row in expected)
    assert (
        collect_multiset(
            queries.repeated_line_removal(spark, small_tables),
            "doc_id",
            "n_lines",
            "n_removed",
            "text",
        )
        == expected
    )
