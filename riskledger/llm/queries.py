"""Predefined reports that run each corpus operator on the full tables in a data directory.

Long texts and arrays are returned as digests, so results are cheap to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from riskledger.llm import bpe
from riskledger.llm.decontamination import measure_contamination
from riskledger.llm.documents import in_fold
from riskledger.llm.exact_dedup import find_exact_duplicates
from riskledger.llm.language_id import UNDETERMINED, TextModel, identify_languages
from riskledger.llm.language_model import score_documents
from riskledger.llm.line_dedup import remove_repeated_lines
from riskledger.llm.quality import QualityModel
from riskledger.llm.secret_scan import BASE_RULES, find_secrets
from riskledger.llm.simhash import find_near_duplicates
from riskledger.llm.substring_dedup import remove_repeated_passages
from riskledger.llm.web_pages import extract_page_fields
from riskledger.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting the token count and digests of the ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_multilingual_tokenizer()
    ).select(
        "doc_id",
        _array_length("token_ids").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the matching benchmark items."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        _array_length("near_item_ids").alias("n_near_items"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based trigram model trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), training=~in_fold(7, 2)
    ).select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id and size of its near-duplicate component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keep_id").alias("component_id"),
        col("group_size").alias("component_size"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's findings for the three base rules, and list the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_length(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and return each document's remaining text."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_removed",
        _array_length("removed_runs").alias("n_runs"),
        col("kept_text").alias("text"),
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page; each row has either ``doc_id`` or ``page_id``.

    The text model is trained on the document labels. Pages use their host and declared language as
    additional signals, and documents use their source.
    """
    docs = read_table(spark, data_dir, "documents")
    model = TextModel.fit(docs)
    pages = extract_page_fields(read_table(spark, data_dir, "pages"))
    predictions = identify_languages(docs, model, host="source").unionByName(
        identify_languages(
            pages, model, host="host", declared="declared", carry=["page_id"]
        ),
        allowMissingColumns=True,
    )
    is_known = col("language") != UNDETERMINED
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", is_known.alias("kept")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows, and report word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _array_length(array: Column | str) -> Column:
    return size(array).cast("long")
