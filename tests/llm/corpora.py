"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.session import create_local_df

# Column names that the operators use internally.
CLASHING_NAMES = "text_hash row kept score words hash bytes node count lines site n_tokens held_out ids a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words from random syllables."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ré", "ta", "vo", "zu", "pi", "da", "go"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions."""
    return " ".join(
        f"{word}{i}" if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "naïve 😀 中文 text\x00 it's <|endoftext|> over"),
    (6, generate_text(6, 30_000)),
    (7, "x" * 70_000),
    (8, generate_text(8, 40)),
    (8, generate_text(8, 40)),
    (9, generate_text(9, 40)),
    (9, generate_text(10, 40)),
    (None, generate_text(11, 40)),
    (None, generate_text(9, 40)),
    (-5, generate_text(8, 40)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(3)
    extra_cols = [
        F.lit(None if i % 2 else name).cast("string").alias(name)
        for i, name in enumerate(CLASHING_NAMES)
    ]
    return df.select("*", F.length("text").cast("long").alias("n_chars"), *extra_cols)


def read_sample_rows(folder: Path, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(folder / f"{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def create_duckdb_connection(docs_df: DataFrame) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    return connection
