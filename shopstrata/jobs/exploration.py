"""Profile landing zone files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators import profiling
from shopstrata.scratch import materialize
from shopstrata.sources.landing import read_dataset, read_landing_zone
from shopstrata.sources.manifest import Dataset, Manifest


def read_csv_inferred(
    spark: SparkSession, path: str, delimiter: str = ","
) -> DataFrame:
    """Read a CSV file with a header, or a directory of such files, inferring column types from the data."""
    tables = {path: read_dataset(spark, path, Dataset(path, "*", delimiter=delimiter))}
    return profiling.with_inferred_types(
        tables, profiling.profile_columns(spark, tables)
    )[path]


def profile_landing_zone(
    spark: SparkSession, manifest: Manifest
) -> dict[str, DataFrame]:
    """Report column types, missing values, sample records and duplicates for every dataset, using two scans."""
    datasets = read_landing_zone(spark, manifest)
    column_profile_df = materialize(profiling.profile_columns(spark, datasets))
    return {
        "columns": column_profile_df,
        "preview": profiling.preview_tables(
            spark, {name: [df] for name, df in datasets.items()}
        ),
        "duplicates": profiling.profile_duplicates(spark, datasets, column_profile_df),
    }
