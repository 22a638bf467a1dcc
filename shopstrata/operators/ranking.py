"""Global ranking without moving the whole table to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join

BANDS_PER_DOUBLING = 256


def rank_descending(df: DataFrame, amount_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a higher ``amount_col``, a non-null monetary amount.

    Distinct amounts are bucketed into logarithmic bands about 0.3% wide and ranked within each band in parallel.
    Only the per-band counts are summed in a single partition, and the range of a double bounds the number of
    bands. ``df`` is scanned more than once, so it should be materialized.
    """
    value = F.col(amount_col)
    signed_log = F.signum(value) * F.log2(1 + F.abs(value))
    band = F.rint(signed_log * BANDS_PER_DOUBLING) + 0.0
    amounts = (
        df.groupBy(amount_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", band)
    )

    def count_preceding_rows(window):
        return F.sum("_rows").over(window) - F.col("_rows")

    band_counts = amounts.groupBy("_band").agg(F.sum("_rows").alias("_rows"))
    offsets = band_counts.select(
        "_band", count_preceding_rows(Window.orderBy(F.desc("_band"))).alias("_offset")
    )
    offset_in_band = count_preceding_rows(
        Window.partitionBy("_band").orderBy(value.desc())
    )
    ranks = amounts.join(offsets, "_band").select(
        amount_col, (F.col("_offset") + offset_in_band + 1).alias(rank_col)
    )
    return lookup_join(df, ranks, amount_col).select(*df.columns, rank_col)
