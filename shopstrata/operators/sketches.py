"""Bounded-size sketches that are built map-side and then merged, so raw values are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import named

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find the non-null string values in each column that occur in at least ``1 / inverse_support`` of all rows.

    The first scan keeps a fixed number of frequent-item counters per column, which are guaranteed to include
    every hot key. The second scan computes exact counts for those candidates only.
    """
    values_df = df.select(*map(named, columns)).toDF(
        *[f"value_{position}" for position in range(len(columns))]
    )
    candidates = values_df.stat.freqItems(
        values_df.columns, support=0.5 / inverse_support
    ).first()
    candidate_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(alias).isin(frequent_items), F.col(alias)).alias("key_value"),
        )
        for name, alias, frequent_items in zip(
            columns, values_df.columns, candidates, strict=True
        )
    ]
    counts = (
        values_df.select(F.inline(F.array(*candidate_structs)))
        .groupBy("column_name", "key_value")
        .count()
    )
    totals = counts.selectExpr(
        "column_name",
        "key_value",
        "count AS approx_rows",
        "sum(count) OVER (PARTITION BY column_name) AS total_rows",
    )
    return totals.filter(
        F.col("key_value").isNotNull()
        & (F.col("approx_rows") * inverse_support >= F.col("total_rows"))
    )
