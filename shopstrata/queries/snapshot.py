"""Access to a directory of exported tables: bronze ``raw_*`` tables, landing archive, manifest and audit log."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.columns import AUDIT_COLUMNS, INGESTED_AT
from shopstrata.jobs.silver import build_silver
from shopstrata.plans.cleaning import RULES, clean_columns
from shopstrata.plans.dimensions import compute_zip_coordinates
from shopstrata.plans.marts import SALES_INPUTS, mart_sales_performance
from shopstrata.scratch import materialize, new_scratch_path
from shopstrata.session import run_concurrently, configure_session
from shopstrata.sources import archive, landing
from shopstrata.sources.lakehouse import DEFAULT_ENVIRONMENT, Lakehouse
from shopstrata.sources.manifest import (
    Dataset,
    Manifest,
    manifest_from_table,
    write_manifest,
)
from shopstrata.sources.table import Table
from shopstrata.streaming.ingest import LoadOptions, ingest_manifest


def ingested_before(cutoff: datetime) -> Column:
    """Return a predicate matching rows ingested into bronze before ``cutoff``."""
    return F.col(INGESTED_AT) < cutoff


def read_without_metadata(table: Table) -> DataFrame:
    """Read a table without its audit columns."""
    return table.read().drop(*AUDIT_COLUMNS)


@dataclass(frozen=True)
class Snapshot:
    """Reads a snapshot directory and uses it to set up environments and a landing zone in a scratch directory."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    @cached_property
    def workspace(self) -> str:
        return new_scratch_path(self.spark, "workspace")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table_name))

    def raw(self, dataset: str) -> DataFrame:
        return self.read(f"raw_{dataset}")

    def bronze(self, datasets: Iterable[str] = RULES) -> dict[str, DataFrame]:
        """Return bronze DataFrames keyed by dataset name. Reads all nine datasets by default."""
        return dict(
            run_concurrently(self.spark, lambda name: (name, self.raw(name)), datasets)
        )

    def cleaned(self, **columns: Sequence[str]) -> dict[str, DataFrame]:
        """Return silver DataFrames with their keys and the requested columns, computed lazily from bronze."""

        def clean_dataset(name: str) -> tuple[str, DataFrame]:
            non_key_columns = [
                column for column in columns[name] if column not in RULES[name].keys
            ]
            return name, clean_columns(self.raw(name), RULES[name], non_key_columns)

        return dict(run_concurrently(self.spark, clean_dataset, columns))

    def locations(self) -> DataFrame:
        """Compute the coordinates of ``dim_geography``.

        The cleaned points are materialized because computing the medians scans them several times.
        """
        return compute_zip_coordinates(
            materialize(
                clean_columns(self.raw("geolocation"), RULES["geolocation"], [])
            )
        )

    def sales_mart(self) -> DataFrame:
        """Compute ``mart_sales_performance`` for downstream reports."""
        return mart_sales_performance(**self.cleaned(**SALES_INPUTS))

    def lakehouse(
        self,
        *datasets: str,
        env: str = DEFAULT_ENVIRONMENT,
        before: datetime | None = None,
    ) -> Lakehouse:
        """Create an environment whose bronze layer is seeded with the snapshot's ``datasets``, without copying them.

        If ``before`` is set, include only rows ingested before that time.
        """
        lake = Lakehouse(self.spark, f"{self.workspace}/lakehouse", env)
        run_concurrently(
            self.spark,
            lambda name: lake.bronze(name).adopt(self.path(f"raw_{name}"), before),
            datasets,
        )
        return lake

    def lakehouse_with_silver(
        self, *datasets: str, env: str = DEFAULT_ENVIRONMENT
    ) -> Lakehouse:
        """Create an environment with :meth:`lakehouse`, then build and write the silver tables for ``datasets``."""
        lake = self.lakehouse(*datasets, env=env)
        build_silver(lake, datasets)
        return lake

    @property
    def landing_zone(self) -> str:
        return f"{self.workspace}/landing"

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    def arrivals(self) -> DataFrame:
        return archive.arrival_times(self.landing_files, self.landing_zone)

    def land_all(self, file_filter: Column | None = None) -> Manifest:
        """Unpack the landing archive, applying ``file_filter`` if given, and return the snapshot's manifest."""
        archive.unpack_archive(
            (
                self.landing_files
                if file_filter is None
                else self.landing_files.filter(file_filter)
            ),
            self.landing_zone,
        )
        return manifest_from_table(self.read("ingestion_config"), self.landing_zone)

    def land(self, dataset: str, file_filter: Column | None = None) -> Manifest:
        """Unpack one dataset's files, applying ``file_filter`` if given, and return a manifest for that dataset."""
        entry = Dataset(dataset, f"shop_{dataset}*.csv")
        files_df = self.landing_files.filter(
            F.col("file_path").startswith(f"{entry.folder}/")
        )
        archive.unpack_archive(
            files_df if file_filter is None else files_df.filter(file_filter),
            self.landing_zone,
        )
        return Manifest(self.landing_zone, (entry,))

    def load(
        self, lake: Lakehouse, manifest: Manifest, options: LoadOptions | None = None
    ) -> None:
        """Run ingestion and raise if a dataset with landing files fails to load, since results would be incomplete."""
        for dataset, result in zip(
            manifest.datasets, ingest_manifest(lake, manifest, options), strict=True
        ):
            if result.error_message and landing.find_dataset_location(
                self.spark, self.landing_zone, dataset
            ):
                raise RuntimeError(
                    f"Loading {dataset.table_name} failed: {result.error_message}"
                )

    def manifest_file(self, manifest: Manifest) -> str:
        """Write a manifest to the JSON file that the loader reads, and return its path."""
        path = f"{self.workspace}/manifest.json"
        write_manifest(self.spark, manifest, path)
        return path
