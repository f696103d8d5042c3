"""Turn a table of raw documents into tokens for training a language model.

The pipeline runs language filtering, exact deduplication, near-deduplication and benchmark
decontamination, then tokenizes the remaining documents. Each stage takes a SparkSession, the previous
stage's output and the input table directory.

All stages treat null text as empty, process long text without truncation, sort null ids last and return
empty output for empty input. The filters pass all columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from riskledger.llm import bpe
from riskledger.llm.decontamination import drop_contaminated
from riskledger.llm.documents import text_or_empty
from riskledger.llm.exact_dedup import drop_exact_duplicates
from riskledger.llm.language_id import TextModel, filter_by_language
from riskledger.llm.queries import load_multilingual_tokenizer
from riskledger.llm.simhash import drop_near_duplicates
from riskledger.session import start_session
from riskledger.sources.tables import read_table
from riskledger.workspace import scratch_tables, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the corpus's labelled languages.

    Documents without letters are dropped. A null ``lang`` or ``source`` is treated as missing evidence. Duplicate
    rows and documents tied between two known languages are kept. A corpus with no labels is returned unfiltered.
    """
    return filter_by_language(docs, TextModel.fit(docs), host="source")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the lowest id.

    Identical rows are reduced to a single row.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of documents connected by a SimHash Hamming distance of at most 4.

    Identical rows are reduced to a single row. Documents without words have a fingerprint of zero.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter items must match in full. Duplicate rows are all kept or all dropped. Documents without words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count, a token digest and a round-trip check.

    All rows are kept, including duplicates. The new columns overwrite existing columns with the same names.
    """
    tokenized_df = bpe.round_trip(docs, load_multilingual_tokenizer())
    checks = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == text_or_empty(),
    }
    return tokenized_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as persist_result:
        for stage_number, (name, transform) in enumerate(STAGES, start=1):
            materialize = persist_result if stage_number == len(STAGES) else stage
            docs = materialize(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline under ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet table for the tokens")
    options = parser.parse_args()
    run(start_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
