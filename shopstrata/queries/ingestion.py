"""Queries that ingest archived landing files into bronze and run the full nightly refresh."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.columns import RUN_ID, SOURCE_FILE
from shopstrata.jobs.gold import MARTS
from shopstrata.jobs.monitoring import record_schema_versions
from shopstrata.jobs.refresh import refresh
from shopstrata.operators.joins import union_all
from shopstrata.plans import monitoring, reconciliation
from shopstrata.plans.cleaning import RULES
from shopstrata.queries.snapshot import Snapshot
from shopstrata.session import run_concurrently, create_local_df
from shopstrata.sources import landing
from shopstrata.sources.audit import audit_log
from shopstrata.sources.lakehouse import DEFAULT_ENVIRONMENT
from shopstrata.sources.manifest import Manifest
from shopstrata.sources.table import Table
from shopstrata.streaming.ingest import (
    LoadOptions,
    ingest_manifest,
    malformed_records_table,
)

# For jobs that load in two runs, the first run ingests the files that landed before this cutoff.
SECOND_RUN_FROM = datetime(2025, 1, 16, tzinfo=UTC)

CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "customer_channel",
)


def ingest_landing_to_bronze(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Load every dataset in the manifest and return bronze control totals for each file and header column."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse(env=env)
    manifest = snapshot.land_all()
    ingest_manifest(lake, snapshot.manifest_file(manifest))
    bronze = _read_dataset_tables(spark, manifest, lake.bronze)
    totals = monitoring.file_control_totals(
        landing.read_headers(spark, manifest), bronze
    )
    return _with_relative_file(snapshot, totals)


def ingest_orders_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files, mapping columns by each file's header, and return the bronze rows."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse()
    snapshot.load(lake, snapshot.land("orders"))
    columns = ["order_id", "customer_id", "order_status", *RULES["orders"].timestamps]
    return _read_bronze_with_lineage(snapshot, lake.bronze("orders"), columns).drop(
        "run_number"
    )


def ingest_reviews_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files, whose comments contain commas, quotes and line breaks, and return the bronze rows."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse()
    snapshot.load(lake, snapshot.land("order_reviews"))
    text_columns = [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
    ]
    columns = [*text_columns, *RULES["order_reviews"].timestamps]
    return _read_bronze_with_lineage(
        snapshot, lake.bronze("order_reviews"), columns
    ).drop("run_number")


def ingest_new_columns(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Load the customer files in two runs, the second of which adds a column, and return the bronze rows."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse()
    in_first_run = F.col("modified_at") < second_run_from
    snapshot.load(
        lake, snapshot.land("customers", in_first_run), LoadOptions(run_id="1")
    )
    snapshot.load(
        lake, snapshot.land("customers", ~in_first_run), LoadOptions(run_id="2")
    )
    return _read_bronze_with_lineage(
        snapshot, lake.bronze("customers"), CUSTOMER_COLUMNS
    )


def ingest_restart_after_stop(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Simulate crash recovery on the item files and return bronze row counts per file, which must match the source.

    The second run is interrupted after writing its rows but before committing its progress,
    and is then restarted. A third run finds no new files.
    """

    def simulate_crash(dataset: str, record_count: int) -> None:
        raise InterruptedError(
            f"Recovery drill: stopped after writing {record_count} records of {dataset}"
        )

    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse()
    in_first_run = F.col("modified_at") < second_run_from
    snapshot.load(
        lake, snapshot.land("order_items", in_first_run), LoadOptions(run_id="1")
    )
    manifest = snapshot.land("order_items", ~in_first_run)
    ingest_manifest(lake, manifest, LoadOptions(run_id="2", after_write=simulate_crash))
    snapshot.load(lake, manifest, LoadOptions(run_id="2"))
    snapshot.load(lake, manifest, LoadOptions(run_id="3"))
    items = _read_bronze_with_lineage(
        snapshot, lake.bronze("order_items"), ["order_id"]
    )
    return _count_records(items, "source_file", "run_number")


def ingest_separate_environments(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Load pre-cutoff payment files into ``dev``, then all files into ``prod``; count rows per environment and file."""
    snapshot = Snapshot(spark, data_dir)
    in_first_run = F.col("modified_at") < second_run_from
    dev = snapshot.lakehouse(env="dev")
    prod = snapshot.lakehouse(env="prod")
    snapshot.load(dev, snapshot.land("order_payments", in_first_run))
    snapshot.load(prod, snapshot.land("order_payments", ~in_first_run))
    payments = union_all(
        _read_bronze_with_lineage(
            snapshot, lake.bronze("order_payments"), ["order_id"]
        ).withColumn("environment_name", F.lit(lake.env))
        for lake in (dev, prod)
    )
    return _count_records(payments, "environment_name", "source_file")


def ingest_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifest twice and return the entries appended to the existing audit log."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse()
    manifest_path = snapshot.manifest_file(snapshot.land_all())
    audit_log(lake).adopt(snapshot.path("ingestion_audit_log"))
    first_log_ids, second_log_ids = (
        [result.log_id for result in ingest_manifest(lake, manifest_path)]
        for _ in range(2)
    )
    new_entries = (
        audit_log(lake)
        .read()
        .filter(F.col("log_id").isin(first_log_ids + second_log_ids))
    )
    return new_entries.select(
        F.when(F.col("log_id").isin(first_log_ids), 1).otherwise(2).alias("run_number"),
        "table_name",
        "status",
        "records_inserted",
        (F.col("error_message") != "").alias("has_error"),
    )


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every dataset, quarantining records with too few or too many fields.

    Return the good, short and long record counts per file.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse()
    manifest = snapshot.land_all()
    ingest_manifest(lake, manifest, LoadOptions(quarantine_malformed=True))
    record_dfs = [
        create_local_df(
            spark, [], f"table_name string, {SOURCE_FILE} string, reason string"
        )
    ]
    for name, df in _read_dataset_tables(spark, manifest, lake.bronze).items():
        record_dfs.append(
            df.select(
                F.lit(name).alias("table_name"),
                SOURCE_FILE,
                F.lit("good").alias("reason"),
            )
        )
    for name, df in _read_dataset_tables(
        spark, manifest, lambda dataset: malformed_records_table(lake, dataset)
    ).items():
        record_dfs.append(
            df.select(F.lit(name).alias("table_name"), SOURCE_FILE, "reason")
        )
    counts = [
        F.count_if(F.col("reason") == reason).alias(f"{reason}_records")
        for reason in ("good", "short", "long")
    ]
    return _with_relative_file(
        snapshot, union_all(record_dfs).groupBy("table_name", SOURCE_FILE).agg(*counts)
    )


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's schema history, derived from the headers of the landed files."""
    snapshot = Snapshot(spark, data_dir)
    return record_schema_versions(
        snapshot.lakehouse(), snapshot.land_all(), snapshot.arrivals()
    ).read()


def refresh_all_layers(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Run the nightly job over the existing bronze tables and the landed files; return each mart's daily totals."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse(*RULES, env=env)
    refresh(
        lake,
        snapshot.manifest_file(snapshot.land_all()),
        LoadOptions(arrivals=snapshot.arrivals()),
    )
    return reconciliation.mart_control_totals(
        {mart.name: lake.gold(mart.name).read() for mart in MARTS}
    )


def _read_dataset_tables(
    spark: SparkSession, manifest: Manifest, table_of: Callable[[str], Table]
) -> dict[str, DataFrame]:
    """Read each dataset's table, skipping tables that do not exist."""
    names = [
        dataset.table_name
        for dataset in manifest.datasets
        if table_of(dataset.table_name).exists()
    ]
    return dict(
        run_concurrently(spark, lambda name: (name, table_of(name).read()), names)
    )


def _with_relative_file(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    relative_path = landing.relative_source_file(snapshot.spark, snapshot.landing_zone)
    return rows.withColumn(SOURCE_FILE, relative_path).withColumnRenamed(
        SOURCE_FILE, "source_file"
    )


def _read_bronze_with_lineage(
    snapshot: Snapshot, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from a bronze table with each row's source file and run number. Missing columns are null."""
    all_columns = [*columns, SOURCE_FILE, RUN_ID]
    df = create_local_df(
        snapshot.spark, [], ", ".join(f"{name} string" for name in all_columns)
    )
    if table.exists():
        df = union_all([df, table.read()])
    lineage_df = df.select(
        *columns, SOURCE_FILE, F.col(RUN_ID).try_cast("int").alias("run_number")
    )
    return _with_relative_file(snapshot, lineage_df)


def _count_records(rows: DataFrame, *group_keys: str) -> DataFrame:
    return rows.groupBy(*group_keys).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
