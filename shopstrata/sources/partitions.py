"""Table partitioning helpers. Partitions are daily or monthly, so their count depends on date range, not volume."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import DAY, MONTH
from shopstrata.functions.measures import month_start
from shopstrata.session import file_io_parallelism

# Partition values as ``yyyy-MM-dd``; ``None`` is the partition for rows with a null date.
Partitions = Collection[str | None]


def distinct_partitions(df: DataFrame, date_expr: Column) -> list[str | None]:
    """Collect the distinct values of a date expression as strings."""
    return [
        row[0]
        for row in df.select(date_expr.alias("date"))
        .distinct()
        .selectExpr("string(date)")
        .collect()
    ]


def in_partitions(date_expr: str, partitions: Partitions) -> Column:
    """Build a predicate matching SQL ``date_expr`` to ``partitions``. On a partition column, this prunes partitions."""
    predicates = [f"{date_expr} IS NULL" if None in partitions else "false"]
    if literals := ", ".join(
        f"DATE '{value}'" for value in sorted(filter(None, partitions))
    ):
        predicates.append(f"{date_expr} IS NOT NULL AND {date_expr} IN ({literals})")
    return F.expr(" OR ".join(predicates))


def partition_by_month(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add the partition column ``_month``, and rebalance the rows for writing.

    Rebalancing produces one file for a small month, while still spreading a large month across many tasks.
    """
    return df.withColumn(MONTH, month_start(timestamp_column)).hint("rebalance", MONTH)


def partition_by_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Like :func:`partition_by_month`, with the partition column ``_day``."""
    return df.withColumn(DAY, F.to_date(timestamp_column)).hint("rebalance", DAY)


def partition_by_sale_date(mart_df: DataFrame) -> DataFrame:
    """Repartition the sales mart for one file per date. Each date is bounded to one row per category and state."""
    return mart_df.repartition(file_io_parallelism(mart_df.sparkSession), "sale_date")
