"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "\x00 ﻿  İ ẞ 😀 é 日本語。",
    "x" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id",
    "digest",
    "size",
    "key",
    "place",
    "document",
    "count",
    "_key_hash",
    "_salt",
    "a.b",
]


def generate_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text in which long n-grams are unlikely to repeat."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMN_NAMES`` as a literal column whose value is its name."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect rows in ascending ID order, nulls first, and assert that any conflicting columns are unchanged."""
    rows = sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is not None, row[id_column]),
    )
    if set(CONFLICTING_COLUMN_NAMES) & set(df.columns):
        assert all(
            row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
    return rows


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a test table without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
