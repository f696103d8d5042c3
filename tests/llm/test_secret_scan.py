"""Test the combined automaton against Python's regular expressions. All credentials are fake."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskledger.llm import queries
from riskledger.llm.automaton import compile_patterns
from riskledger.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    Scanner,
    find_secrets,
    redact,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    documents,
    sha256,
    read_documents,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "apikey",
    "AKIA",
    "0123456789",
    "abcdef",
    "XYZ",
    *'=: "é\n',
]
BASE_SCANNER = Scanner(BASE_RULES)


def expected_findings(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_rules_match_reference_regexes(text):
    assert [
        (kind, start, end) for kind, start, _, end in BASE_SCANNER.scan(text.encode())
    ] == expected_findings(text)


def test_discarded_match_still_consumes_input():
    assert BASE_SCANNER.scan(b"token=token: abcdefgh") == []


@pytest.mark.parametrize(
    "pattern",
    [b"(a|bc)*c", b"a{2,3}b?", b"(ab|a){2,}", b"(?:a?b?)+c{2}", b"[^a].|", b"a{0}b"],
)
@settings(max_examples=40, deadline=None)
@given(text=st.text("abc", max_size=9).map(str.encode))
def test_automata_match_regex_semantics(pattern, text):
    regex = re.compile(pattern)
    offsets = range(len(text) + 1)
    assert compile_patterns([regex]).match_ends(text, 0) == [
        end for end in offsets if regex.fullmatch(text[:end])
    ]
    bytes_read, _ = compile_patterns([regex], find_starts=True).accepting_places(
        text[::-1]
    )
    assert sorted(len(text) - bytes_read) == [
        start for start in offsets if regex.match(text, start)
    ]


def test_automata_are_minimal():
    assert len(compile_patterns([re.compile(b"ax*|bx*|c(xx)*x?")]).transitions) == 3


@pytest.mark.parametrize("secret", [r"\bkey", "^key", "k+?", "k(?=y)", "k*"])
def test_rejects_unsupported_rules(secret):
    with pytest.raises(ValueError):
        Scanner([Rule("odd", secret)])


def test_detects_known_secret_formats():
    scanner = Scanner(RULES)
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTWFkZVVw\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-000000-MadeUpMadeUp",
        "web_token": "eyJMadeUpMadeUp.eyJMadeUpMadeUp.MadeUp",
        "url_password": "://user:madeup@",
        "bearer": "Authorization: Bearer MadeUpMadeUpMadeUp",
    }
    for kind, example in examples.items():
        ((detected_kind, start, _, end),) = scanner.scan(f"é {example} é".encode())
        assert (detected_kind, start, end) == (kind, 2, 2 + len(example))


def test_find_secrets_handles_edge_cases(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "\U0001f600é token = '" + "ab" * 12),
        (2, "word " * 300_000 + "AKIA" + "0" * 30),
    ]
    scanned = (
        find_secrets(documents(spark, rows))
        .select("doc_id", "secrets", "salt")
        .collect()
    )
    actual = Counter(
        (
            row.doc_id,
            row.salt,
            *((secret.kind, secret.start, secret.end) for secret in row.secrets),
        )
        for row in scanned
    )
    assert actual == Counter(
        (doc_id, "theirs", *expected_findings(text)) for doc_id, text in rows
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_redaction_preserves_surrounding_text(spark):
    rows = [
        (1, f"é token = '{'ab' * 12}' and AKIA{'Z' * 16}."),
        (2, None),
        (3, "clean"),
    ]
    expected = [(1, "é token = '[SECRET]' and [SECRET]."), *rows[1:]]
    assert collect_multiset(
        redact(find_secrets(documents(spark, rows))), "doc_id", "text"
    ) == Counter(expected)


def test_report_matches_reference(spark, medium_tables):
    expected = Counter()
    for doc_id, text in read_documents(spark, medium_tables):
        findings = expected_findings(text)
        kind_counts = Counter(kind for kind, _, _ in findings)
        serialised = ",".join(":".join(map(str, finding)) for finding in findings)
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialised),
            serialised,
        ] += 1
    assert any(row[1] for row in expected)
    assert (
        collect_multiset(queries.secret_findings(spark, medium_tables), "*") == expected
    )
