"""Detect and redact credentials, with all rules compiled into one deterministic finite automaton (DFA).

A single reverse pass over a text's bytes finds the start offset of every match of every rule. Only the
matches are rescanned to find their end offsets. The scan is row-wise and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from riskledger.llm.automaton import compile_patterns
from riskledger.llm.documents import utf8_text

FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(("start", "secret_start", "end"), pa.int64()),
        }
    )
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Its matches are leftmost-longest and non-overlapping.

    Attributes:
        kind: The name under which findings are reported.
        secret: Regex for the secret itself, matched against bytes.
        context: Regex that must match immediately before the secret; included in the match.
        min_length: Minimum secret length in bytes. Shorter matches are dropped but still consume their input.
        ignore_case: Whether ASCII letters are matched case-insensitively.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    ignore_case: bool = False

    def pattern(self, *parts: str) -> re.Pattern[bytes]:
        """Concatenate ``parts`` and compile them as a bytes regex with this rule's case sensitivity."""
        return re.compile(
            "".join(f"(?:{part})" for part in parts).encode(),
            re.IGNORECASE if self.ignore_case else 0,
        )


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        context=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats for private keys, service tokens and credentials in URLs and headers.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----([\r\nA-Za-z0-9+/=]+-----END ([A-Z]+ )?PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule(
        "web_token",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        min_length=30,
    ),
    Rule(
        "url_password",
        context=r"://[A-Za-z0-9._%-]+:",
        secret=r"[^\x00-\x20/@]+@",
        min_length=4,
    ),
    Rule(
        "bearer",
        context=r"authorization: *bearer +",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=16,
        ignore_case=True,
    ),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


class Scanner:
    """Secret scanner that finds match starts with one combined DFA and match ends with per-rule DFAs."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        if not rules or any(rule.pattern(rule.secret).fullmatch(b"") for rule in rules):
            raise ValueError("a scan needs rules whose secrets can't be empty")
        self._rules = tuple(rules)
        self._starts = compile_patterns(
            [rule.pattern(rule.context, rule.secret) for rule in rules],
            find_starts=True,
        )
        self._contexts = [
            compile_patterns([rule.pattern(rule.context)]) for rule in rules
        ]
        self._secrets = [
            compile_patterns([rule.pattern(rule.secret)]) for rule in rules
        ]

    def scan(self, data: bytes) -> list[tuple[str, int, int, int]]:
        """Return the findings in UTF-8 ``data`` with code point offsets, ordered by start and then rule."""
        bytes_read, rule_indices = self._starts.accepting_places(data[::-1])
        matches = list(
            self._matches(
                data, (len(data) - bytes_read).tolist(), rule_indices.tolist()
            )
        )
        if not matches:
            return []
        continuation_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
        return [
            (kind, *(offsets - np.searchsorted(continuation_bytes, offsets)).tolist())
            for kind, offsets in matches
        ]

    def _matches(
        self, data: bytes, starts: list[int], rule_indices: list[int]
    ) -> Iterator[tuple[str, np.ndarray]]:
        last_match_ends = [0] * len(self._rules)
        for start, rule_idx in sorted(zip(starts, rule_indices, strict=True)):
            if start < last_match_ends[rule_idx]:
                continue
            context_ends = self._contexts[rule_idx].match_ends(data, start)
            end, secret_start = max(
                (end, pos)
                for pos in context_ends
                for end in self._secrets[rule_idx].match_ends(data, pos)
            )
            last_match_ends[rule_idx] = end
            if end - secret_start >= self._rules[rule_idx].min_length:
                yield self._rules[rule_idx].kind, np.array([start, secret_start, end])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full ``text`` and add the findings as ``secrets``, replacing any column of that name.

    Each finding has a ``kind`` and three code point offsets: the match ``start``, the ``secret_start`` after
    its context and the exclusive ``end``. Findings are ordered by start and then by rule, and findings of
    different kinds may overlap. Null or empty text has no findings. Rows are scanned independently, so
    duplicate rows, null ids and other columns pass through, and empty input returns an empty DataFrame.
    """
    scanner = Scanner(rules)

    @arrow_udf(from_arrow_type(FINDINGS_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text.as_py()) for text in texts], FINDINGS_TYPE)

    # Mark the UDF nondeterministic so the optimiser doesn't rerun it for every expression that reads the findings.
    return docs.withColumn("secrets", scan_udf.asNondeterministic()(utf8_text()))


def redact(scanned_docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace the secrets detected by `find_secrets` in ``text``; overlapping secrets share one placeholder.

    The context before each secret is preserved, and null text stays null.
    """

    def redact_text(text: str | None, findings: list[dict]) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (finding["secret_start"], finding["end"]) for finding in findings
        ):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else text

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, findings: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), findings.to_pylist()), pa.string()
        )

    return scanned_docs.withColumn("text", redact_udf("text", "secrets"))
