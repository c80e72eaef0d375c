"""Helpers for building small test corpora. All text here is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.literal import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    at block bucket candidates component copies count draw end found host ids key kept label leaf
    node offset path place row rule run scan score size spans start verdict vector window words a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "123 !!!",
    "\0",
    "😀 语言 e\u0301 İ",
    "x" * 300_000,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("other").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string")
    )


def random_words(
    rng: random.Random, word_count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(word_count)
    ]


def random_text(
    rng: random.Random, word_count: int, alphabet: str = "abcdefghij"
) -> str:
    return " ".join(random_words(rng, word_count, alphabet))


def read_sample_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
