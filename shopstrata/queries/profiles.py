"""Profiling of landing files before ingestion, and lightweight profiling of bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import profiling, sketches
from shopstrata.plans.monitoring import ITEM_JOIN_KEYS
from shopstrata.queries.snapshot import Snapshot
from shopstrata.sources.landing import iter_dataset_batches, read_landing_zone


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landing dataset from its values."""
    return profiling.profile_schema(spark, _read_landed_datasets(spark, data_dir))


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each landing dataset."""
    return profiling.profile_row_counts(spark, _read_landed_datasets(spark, data_dir))


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five records from each landing dataset."""
    manifest = Snapshot(spark, data_dir).land_all()
    batches = {
        entry.table_name: iter_dataset_batches(spark, manifest.landing_base_path, entry)
        for entry in manifest.datasets
    }
    return profiling.preview_tables(spark, batches)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates in each landing dataset."""
    return profiling.profile_duplicates(spark, _read_landed_datasets(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column in each landing dataset."""
    return profiling.profile_nulls(spark, _read_landed_datasets(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze column's approximate distinct count, exact null count and maximum value length."""
    return profiling.profile_cardinality(spark, Snapshot(spark, data_dir).bronze())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, product and seller keys that account for at least 1% of bronze items and cause join skew."""
    return sketches.find_hot_keys(
        Snapshot(spark, data_dir).raw("order_items"), ITEM_JOIN_KEYS
    )


def _read_landed_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_landing_zone(spark, Snapshot(spark, data_dir).land_all())
