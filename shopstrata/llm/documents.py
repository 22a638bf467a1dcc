"""Shared document schema for corpus operators, and join helpers that apply their results to the input.

A document table has an integer ``doc_id`` and a ``text``. Null text is treated as empty, and invalid UTF-8 bytes are
replaced with U+FFFD. Ids should be unique, but this is not required: rows are keyed by id and text hash, so rows with
a null or duplicate id are still evaluated on their own text. Operators select their input columns before adding
new ones, so extra columns never cause name collisions.
"""

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.operators.joins import join_null_safe
from shopstrata.scratch import materialize_and_clean_up, materialize

DOCUMENT_KEY = ["doc_id", "text_hash"]

# About 100 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


def sanitized_text() -> Column:
    """Return the ``text`` column as valid, non-null UTF-8."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the sanitized ``text`` of every row."""
    return docs.select(*key_columns(), sanitized_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key, nesting all original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if small enough. Larger inputs use a shuffle join.

    Without the hint, Spark would only learn the size after it had started shuffling the texts on the other side.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose key is not in ``excluded_keys``."""
    return join_null_safe(
        select_keyed_rows(docs),
        materialize_for_join(excluded_keys.select(DOCUMENT_KEY)),
        DOCUMENT_KEY,
        "left_anti",
    ).select("row.*")


def filter_documents(
    docs: DataFrame, flag_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one unchanged row per key flagged ``kept``. ``flag_rows`` must return a flag for each row of ``docs``."""

    def find_dropped_or_duplicate_keys() -> DataFrame:
        by_key = (
            flag_rows(docs)
            .groupBy(DOCUMENT_KEY)
            .agg(F.max("kept").alias("kept"), F.count("*").alias("n_rows"))
        )
        return by_key.filter(~F.col("kept") | (F.col("n_rows") > 1))

    dropped_or_duplicate_keys = materialize_and_clean_up(find_dropped_or_duplicate_keys)
    unique_rows = exclude_documents(docs, dropped_or_duplicate_keys)
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = join_null_safe(
        select_keyed_rows(docs),
        materialize_for_join(duplicate_keys.select(DOCUMENT_KEY)),
        DOCUMENT_KEY,
        "left_semi",
    )
    deduplicated = duplicate_rows.groupBy(DOCUMENT_KEY).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)
