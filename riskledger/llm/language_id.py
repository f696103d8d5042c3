"""Identify languages by Bayesian fusion of a document's text, declared language and host name.

    P(language | all) ~ P(text | language) x P(declared | language) x P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards top-level suffix, and suffix
towards the corpus. The priors and the reliability of declared languages are estimated from grouped sums
of text-only predictions (soft votes). Estimates are leave-one-out: they exclude the document being scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    element_at,
    explode,
    first,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    nullif,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from riskledger.llm.arrays import sizes_to_offsets, sum_segments
from riskledger.llm.documents import (
    DOC_KEY_COLUMNS,
    filter_by_keep_flags,
    key_columns,
    utf8_text,
)
from riskledger.llm.frames import bind_once, count_by_index
from riskledger.llm.web_pages import parse_language_code
from riskledger.llm.words import bytes_matching, iter_text_slices
from riskledger.operators.skew import join_lookup
from riskledger.workspace import stage

UNDETERMINED = "und"
ADDRESS_LEVELS = ("suffix", "domain", "host")
# Caps the trigram count table at 2**MAX_TABLE_BITS entries, regardless of the number of languages.
MAX_TABLE_BITS = 23
MAX_BUCKET_BITS = 17
# Fraction of each language's probability mass spread uniformly over all trigrams, including unseen ones.
UNSEEN_SHARE = 0.01
# Each byte appears in three trigrams, so scale the log-likelihood to avoid triple counting.
TEXT_WEIGHT = 1 / 3
# Pseudo-count, in documents, given to the parent level of the hierarchy.
SMOOTHING = 10.0
# Prior probability that a declared language is correct.
DECLARATION_TRUST = 0.8
MIN_CONFIDENCE = 0.5

NON_LETTER_BYTES = bytes_matching(rb"[^A-Za-z\x80-\xFF]")
LETTER_TRANSLATION_TABLE = bytes.maketrans(
    NON_LETTER_BYTES, b" " * len(NON_LETTER_BYTES)
).lower()


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams of words.

    Attributes:
        languages: Known language codes, followed by `UNDETERMINED`, a fallback class with a uniform
            trigram distribution.
        log_probabilities: Log probabilities indexed by language and trigram bucket.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, label_col: str = "lang") -> TextModel:
        """Fit on trigram counts from the full texts, ignoring rows whose ``label_col`` isn't a language tag."""
        texts = labelled_df.select(
            parse_language_code(label_col).alias("language"), utf8_text().alias("text")
        )
        texts = texts.where(col("language") != UNDETERMINED)
        # Safe to collect: codes have at most three letters, so cardinality is bounded.
        languages = sorted(
            row.language for row in texts.select("language").distinct().collect()
        )
        bits = min(MAX_BUCKET_BITS, MAX_TABLE_BITS - len(languages).bit_length())

        def iter_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            language_indices = np.searchsorted(languages, batch["language"].to_pylist())
            for span in iter_text_slices(batch["text"]):
                buckets, offsets = _hash_trigrams(batch["text"][span], bits)
                yield np.repeat(
                    language_indices[span] << bits, np.diff(offsets)
                ) + buckets

        counts = count_by_index(texts, iter_indices, len(languages) << bits).reshape(
            len(languages), 2**bits
        )
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        uniform = np.full((1, 2**bits), 0.5**bits)
        probs = np.vstack(
            [(1 - UNSEEN_SHARE) * frequencies + UNSEEN_SHARE * uniform, uniform]
        )
        return cls((*languages, UNDETERMINED), np.log(probs).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    host: str | None = None,
    declared: str | None = None,
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's most likely ``language``, its ``confidence`` and the full ``posterior``.

    ``host`` and ``declared`` name optional host name and language tag columns; nulls and tags unknown to the
    model are ignored. Posterior order and tie-breaking follow ``model.languages``. Text that is null, has no
    letters or resembles no known language is `UNDETERMINED`. Long texts are scored in full. Only the ``carry``
    columns pass through, so other input columns can't cause name collisions. Rows with null ids and duplicate
    rows each get a result, and empty input produces empty output.
    """
    languages = model.languages
    signals = stage(
        _extract_language_signals(docs, model, host, declared, carry),
        "language-evidence",
    )
    levels = [name for name in (*ADDRESS_LEVELS, "declared") if name in signals.columns]

    group_keys = map_from_arrays(lit(["corpus", *levels]), array(lit(""), *levels))
    votes = signals.select(explode(group_keys).alias("level", "name"), "vote").dropna()
    vote_sums = array(*(F.sum(col("vote")[i]) for i in range(len(languages))))
    totals = stage(
        votes.groupBy("level", "name").agg(vote_sums.alias("votes")), "language-votes"
    )
    summary = (
        totals.groupBy("level")
        .agg(F.count("*").alias("size"), first("votes").alias("votes"))
        .collect()
    )
    level_sizes = {row.level: row.size for row in summary}
    corpus_votes = next(
        (row.votes for row in summary if row.level == "corpus"), [0.0] * len(languages)
    )

    for level in levels:
        lookup_df = (
            totals.where(col("level") == level)
            .select("name", "votes")
            .toDF(level, f"{level}_votes")
        )
        signals = join_lookup(
            signals, lookup_df, level, level_sizes.get(level, 0), "left"
        )

    prior = _smooth_with_prior(
        _subtract_own_vote(lit(corpus_votes)),
        lit([1 / len(languages)] * len(languages)),
    )
    for level in ADDRESS_LEVELS if host else ():
        prior = _smooth_with_prior(
            _subtract_own_vote(coalesce(f"{level}_votes", "vote")), prior
        )
    weights = zip_with("vote", prior, lambda vote, prob: vote * prob)
    if declared:
        weights = zip_with(
            weights,
            _declaration_likelihoods(languages, corpus_votes),
            lambda a, b: a * b,
        )

    fallback_posterior = lit(
        [float(language == UNDETERMINED) for language in languages]
    )
    posterior_df = signals.select(
        "carried", coalesce(_normalise(weights), fallback_posterior).alias("posterior")
    )
    confidence = array_max("posterior")
    prediction = element_at(
        lit(list(languages)), array_position("posterior", confidence).cast("int")
    )
    return posterior_df.select(
        "carried.*",
        prediction.alias("language"),
        confidence.alias("confidence"),
        "posterior",
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    wanted: Sequence[str] | None = None,
    host: str | None = None,
    declared: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep rows whose total posterior over the ``wanted`` languages is at least ``min_confidence``.

    ``wanted`` defaults to all known languages, so text that is ambiguous between two of them is kept.
    If the model has no known languages, all rows are kept. All columns pass through unchanged.
    """
    known_languages = model.languages[:-1]
    if not known_languages:
        return docs
    wanted_mask = lit(
        [
            float(language in (known_languages if wanted is None else wanted))
            for language in model.languages
        ]
    )
    wanted_prob = _array_sum(
        zip_with("posterior", wanted_mask, lambda prob, is_wanted: prob * is_wanted)
    )
    predictions = identify_languages(docs, model, host, declared, key_columns())
    return filter_by_keep_flags(
        docs,
        predictions.select(
            *DOC_KEY_COLUMNS, (wanted_prob >= min_confidence).alias("kept")
        ),
    )


def _extract_language_signals(
    docs: DataFrame,
    model: TextModel,
    host: str | None,
    declared: str | None,
    carry: Sequence[Column | str],
) -> DataFrame:
    """Extract each row's grouping keys and ``vote`` (normalised text likelihoods, null if there are no letters)."""
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    @arrow_udf("array<double>")
    def vote_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_text_likelihoods(texts[span], log_probs_bc.value)
                for span in iter_text_slices(texts)
            ]
        )

    columns = {"carried": struct(*carry), "vote": vote_udf(utf8_text())}
    if host:
        hostname = lower(col(host).cast("string"))
        # Null out levels that equal the full host name, so that short names don't double-count their votes.
        suffix, domain = (
            nullif(substring_index(hostname, ".", -num_labels), hostname)
            for num_labels in (1, 2)
        )
        columns |= dict(zip(ADDRESS_LEVELS, (suffix, domain, hostname)))
    if declared:
        code = parse_language_code(declared)
        columns["declared"] = when(code.isin(*model.languages[:-1]), code)
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def _declaration_likelihoods(
    languages: Sequence[str], corpus_votes: list[float]
) -> Column:
    """Estimate P(declared | language) as the smoothed fraction of each language's documents with the row's tag."""

    def compute_likelihood(declared_count: Column, index: Column) -> Column:
        is_declared = get(lit(list(languages)), index) == col("declared")
        prior = when(is_declared, DECLARATION_TRUST).otherwise(
            (1 - DECLARATION_TRUST) / len(languages)
        )
        language_count = get(lit(corpus_votes), index) - get("vote", index)
        likelihood = (declared_count + SMOOTHING * prior) / (language_count + SMOOTHING)
        return when(col("declared").isNull(), 1.0).otherwise(likelihood)

    return transform(
        _subtract_own_vote(coalesce("declared_votes", "vote")), compute_likelihood
    )


def _subtract_own_vote(votes: Column) -> Column:
    return zip_with(
        votes, "vote", lambda total, own_vote: greatest(total - own_vote, lit(0.0))
    )


def _smooth_with_prior(votes: Column, parent_prior: Column) -> Column:
    return _normalise(
        zip_with(votes, parent_prior, lambda count, prob: count + SMOOTHING * prob)
    )


def _normalise(weights: Column) -> Column:
    return bind_once(
        weights,
        lambda values: bind_once(
            _array_sum(values), lambda total: transform(values, lambda x: x / total)
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _compute_text_likelihoods(texts: pa.Array, log_probs: np.ndarray) -> pa.ListArray:
    buckets, offsets = _hash_trigrams(texts, int(math.log2(log_probs.shape[1])))
    log_likelihoods = TEXT_WEIGHT * np.column_stack(
        [sum_segments(row[buckets], offsets) for row in log_probs]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    probs = (likelihoods / likelihoods.sum(axis=1, keepdims=True)).ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(offsets)) * len(log_probs),
        probs,
        mask=pa.array(np.diff(offsets) == 0),
    )


def _hash_trigrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte, and return the bucket ids and per-text offsets."""
    text_bytes = texts.to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *text_bytes, b""]).translate(LETTER_TRANSLATION_TABLE), np.uint8
    ).astype(np.uint32)
    letter_positions = np.flatnonzero(data[1:-1] != ord(" "))
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[letter_positions]
    buckets = trigrams * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)
    return buckets.astype(np.intp), np.searchsorted(
        letter_positions, sizes_to_offsets([len(text) + 1 for text in text_bytes])
    )
