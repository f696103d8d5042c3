"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskledger.small_tables import create_small_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc_no",
        "text_hash",
        "row_no",
        "salt",
        "finding_0",
        "FINDING_1",
        "count",
        "kept",
        "keep_id",
        "score",
    ),
    *(
        "rank",
        "position",
        "start",
        "fingerprint",
        "chunks",
        "n_words",
        "token_ids",
        "secrets",
        "host",
        "a.b",
    ),
)


def generate_text(seed: int, length: int, vocabulary: int = 5_000) -> str:
    word_ids = random.Random(seed).choices(range(vocabulary), k=length)
    return " ".join(f"w{word_id}" for word_id in word_ids)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "One"),
    (905, "Ünï cödé 日本語 \U0001f600 \x00 \x1c İ ẞ"),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (907, generate_text(9071, 60)),
    (907, generate_text(9072, 60)),
    (None, generate_text(908, 60)),
    (None, generate_text(909, 60)),
    (None, None),
    (-910, generate_text(909, 60)),
    (911, generate_text(911, 250_000)),
    (912, "x" * 40_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, converting list values to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def read_documents(
    spark: SparkSession, data_dir: str, table: str = "documents", key: str = "doc_id"
) -> list[Document]:
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet")
        .select(key, "text")
        .collect()
    ]


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def min_doc_id(ids: Sequence[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
