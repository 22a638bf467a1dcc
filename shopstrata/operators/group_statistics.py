"""Exact medians and modes for groups of any size.

Spark's built-in ``median`` and ``mode`` hold all distinct values of a group in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.scratch import materialize

MAX_VALUES_PER_GROUP = 100_000
HISTOGRAM_BINS = 1024


def compute_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the most frequent non-null value of each column per key, breaking ties by the smallest value."""
    counts = _unpivot_values(df, key, columns).groupBy(key, "column", "value").count()
    sort_key = F.struct((-F.col("count")).alias("rarity"), "value")
    return counts.groupBy(key).agg(
        *[
            F.min(F.when(F.col("column") == position, sort_key))["value"].alias(name)
            for position, name in enumerate(columns)
        ]
    )


def compute_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute the exact median of each column of finite numbers per non-null key. Keys without values are omitted.

    Clamping values to a range that contains the middle values preserves the median. For each group larger
    than ``max_values``, distributed histograms narrow that range until it contains at most that many values.
    After clamping, each group's distinct values fit in one task's memory. ``df`` is scanned once per
    histogram, so it should be materialized.
    """
    group_cols = [key, "column"]
    values_df = _unpivot_values(df.filter(F.col(key).isNotNull()), key, columns)
    initial_bounds = values_df.groupBy(*group_cols).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("inside"),
    )
    exceeds_limit = F.col("inside") > max_values
    pending = initial_bounds.filter(exceeds_limit)
    converged = []
    while not pending.isEmpty():
        bounds = materialize(
            _narrow_median_bounds(
                lookup_join(values_df, pending, group_cols), group_cols
            )
        )
        converged.append(bounds.filter(~exceeds_limit))
        pending = bounds.filter(exceeds_limit)
    if converged:
        values_df = _clamp(
            lookup_join(values_df, union_all(converged), group_cols, "left")
        )
    return values_df.groupBy(key).agg(
        *[
            F.median(F.when(F.col("column") == position, F.col("value"))).alias(name)
            for position, name in enumerate(columns)
        ]
    )


def _unpivot_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    values_df = df.select(key, F.posexplode(F.array(*columns)).alias("column", "value"))
    return values_df.filter(F.col("value").isNotNull())


def _clamp(values_df: DataFrame) -> DataFrame:
    return values_df.withColumn("value", F.least(F.greatest("value", "low"), "high"))


def _narrow_median_bounds(values_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Narrow each group's ``low`` and ``high`` bounds to the histogram bins that contain its middle values."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # Each bound gets its own bin, so values clamped to it are never counted as inside the range.
    bin_number = F.when(value == low, -1).otherwise(
        F.floor((value - low) / (high - low) * HISTOGRAM_BINS)
    )
    bins = (
        _clamp(values_df)
        .groupBy(*group_cols, bin_number.alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total = F.sum("size").over(group_window)
    running_total = F.sum("size").over(group_window.orderBy("bin"))
    is_median_bin = (2 * running_total >= total) & (
        2 * (running_total - F.col("size")) <= total
    )
    median_bins = bins.withColumn("holds_middle", is_median_bin).filter("holds_middle")
    # With two median bins, the middle values are the maximum of the lower bin and the minimum of the upper bin.
    spans_two_bins = F.count("*") == 2
    is_single_value = F.min("least") == F.max("greatest")
    return median_bins.groupBy(*group_cols).agg(
        F.when(spans_two_bins, F.min("greatest"))
        .otherwise(F.min("least"))
        .alias("low"),
        F.when(spans_two_bins, F.max("least"))
        .otherwise(F.max("greatest"))
        .alias("high"),
        F.when(spans_two_bins | is_single_value, 0)
        .otherwise(F.sum("size"))
        .alias("inside"),
    )
