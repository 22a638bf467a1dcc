"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.columns import (
    INGESTED_AT,
    LANDED_AT,
    MERGE_ACTION,
    RECORD_HASH,
    SOURCE_FILE,
    get_data_columns,
    named,
)
from shopstrata.functions.text import record_hash
from shopstrata.operators.sieve import key_hash, split_by_bloom_filter


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``rank_col``. Null keys compare equal.

    Spark applies this limit inside every map task before the shuffle (``WindowGroupLimit ... Partial``), so
    a hot key shuffles at most ``n`` rows per task.
    """
    window = Window.partitionBy(*map(named, keys)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def load_time(df: DataFrame) -> Column:
    """Return the file landing time, falling back to the ingestion time. Used by both silver and SCD2 tables."""
    return (
        F.coalesce(LANDED_AT, INGESTED_AT)
        if LANDED_AT in df.columns
        else F.col(INGESTED_AT)
    )


def latest_first_ordering(
    df: DataFrame, keys: Sequence[str], last_resort: Sequence[str] = ()
) -> list[Column]:
    """Return sort expressions that order a key's rows by :func:`load_time`, latest first.

    Ties are broken by the data columns in table order, then source file, then ``last_resort``, all ascending
    with nulls last. This makes the result independent of input order and batch boundaries.
    """
    value_cols = [
        name for name in get_data_columns(df) if name not in (*keys, *last_resort)
    ]
    source_cols = [SOURCE_FILE] if SOURCE_FILE in df.columns else []
    return [
        load_time(df).desc(),
        *[
            named(name).asc_nulls_last()
            for name in (*value_cols, *source_cols, *last_resort)
        ],
    ]


def select_dedup_columns(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Prune columns that cannot affect the deduplicated values of ``required_cols``, which must include the key.

    Ties are broken from left to right, so data columns after the last required one do not matter. Spark cannot
    infer that, and would read, cast and shuffle every column because it appears in the sort order.
    """
    data_cols = get_data_columns(df)
    sort_cols = data_cols[: max(map(data_cols.index, required_cols)) + 1]
    return df.select(
        *map(named, sort_cols),
        *[name for name in (INGESTED_AT, LANDED_AT) if name in df.columns]
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], last_resort: Sequence[str] = ()
) -> DataFrame:
    """Return the latest full row per key, according to :func:`latest_first_ordering`."""
    return top_n_per_key(
        df, keys, latest_first_ordering(df, keys, last_resort), 1, "_position"
    ).drop("_position")


def deduplicate_stored_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_key`, for stored data that is cheaper to scan three times than to shuffle.

    Unique keys need no comparison, so only their hashes are shuffled. Their rows stay colocated with the rest of
    their load, which also improves compression.
    """
    candidates, unique_df = split_by_bloom_filter(
        df, keys, df.groupBy(key_hash(keys)).count().filter("count > 1")
    )
    return unique_df.union(deduplicate_by_key(candidates, keys))


def upsert_latest(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``batch_df`` into ``target_df``, which must be unique by key, keeping the latest row in a single shuffle.

    ``_merge_action`` records whether each key was ``inserted``, or its data ``updated`` or ``unchanged``.
    """
    combined = target_df.withColumn("_stored", F.lit(True)).unionByName(
        batch_df, allowMissingColumns=True
    )
    target_first = [
        F.asc_nulls_last("_stored"),
        *latest_first_ordering(combined, keys, ["_stored"]),
    ]
    candidates = top_n_per_key(combined, keys, target_first, 2, "_position").drop(
        "_position"
    )
    values = F.struct(*map(named, get_data_columns(combined.drop("_stored"))))
    old_values = F.max(F.when(F.col("_stored"), values)).over(
        Window.partitionBy(*map(named, keys))
    )
    action = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values != values, "updated")
        .otherwise("unchanged")
    )
    return deduplicate_by_key(
        candidates.withColumn(MERGE_ACTION, action), keys, ["_stored"]
    ).drop("_stored")


def deduplicate_per_load(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key and :func:`load_time`, with the load time in ``_landed_at``."""
    with_load_time = df.filter(named(key).isNotNull()).withColumn(
        LANDED_AT, load_time(df)
    )
    return deduplicate_by_key(with_load_time, [key, LANDED_AT])


def deduplicate_by_content(df: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, adding the record hash, occurrence count and first and last ingestion times."""
    data_cols = [named(name) for name in get_data_columns(df)]
    counts_df = df.groupBy(*data_cols).agg(
        F.count("*").alias("copies"),
        F.min(INGESTED_AT).alias("first_ingested"),
        F.max(INGESTED_AT).alias("last_ingested"),
    )
    return counts_df.select(
        *data_cols,
        record_hash(*data_cols).alias(RECORD_HASH),
        "copies",
        "first_ingested",
        "last_ingested"
    )
