"""Nightly job operations: quarantine, failure recovery, run history and environment comparison."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.jobs import comparison
from shopstrata.jobs.gold import GOLD_TABLES, MARTS, build_gold
from shopstrata.jobs.refresh import refresh
from shopstrata.jobs.run_history import pipeline_runs
from shopstrata.jobs.silver import build_silver
from shopstrata.operators.joins import union_all
from shopstrata.plans.cleaning import RULES
from shopstrata.plans.marts import SALES_INPUTS
from shopstrata.plans.reconciliation import mart_control_totals
from shopstrata.queries.ingestion import SECOND_RUN_FROM
from shopstrata.queries.snapshot import Snapshot, ingested_before
from shopstrata.scratch import materialize
from shopstrata.session import run_concurrently
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table
from shopstrata.streaming.ingest import LoadOptions, malformed_records_table

# Exclusive ingestion time cutoff that defines the earlier state of the bronze layer.
EARLIER_STATE_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)

_SALES_MART = "mart_sales_performance"
_DRILL_ERROR = "Recovery drill: this write was made to fail"


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job with quarantine enabled and return daily mart totals and quarantine row counts."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse(*RULES)
    manifest = snapshot.land_all()
    refresh(
        lake,
        snapshot.manifest_file(manifest),
        LoadOptions(arrivals=snapshot.arrivals()),
        quarantine=True,
    )
    quarantine_tables = {
        "quarantine_malformed_records": [
            malformed_records_table(lake, dataset.table_name)
            for dataset in manifest.datasets
        ],
        "quarantine_shifted_reviews": [lake.quarantine("order_reviews")],
        "quarantine_order_items": [lake.quarantine("order_items")],
    }
    totals_df = mart_control_totals(
        {mart.name: lake.gold(mart.name).read() for mart in MARTS}
    )
    summary_dfs = [
        totals_df.withColumnsRenamed(
            {"mart_name": "table_name", "mart_rows": "row_count"}
        )
    ]
    for name, tables in quarantine_tables.items():
        df = union_all(
            [
                spark.range(0).select(),
                *(table.read().select() for table in tables if table.exists()),
            ]
        )
        summary_dfs.append(
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        )
    return union_all(summary_dfs)


def keep_last_good_tables(
    spark: SparkSession, data_dir: str, earlier: datetime = EARLIER_STATE_CUTOFF
) -> DataFrame:
    """Run a recovery drill and return daily totals for silver orders and the sales mart after each of four runs.

    New rows are appended to bronze after run 1. Run 2 fails while writing orders, and run 3 while writing the mart.
    """
    snapshot = Snapshot(spark, data_dir)
    run_totals = []
    lake = snapshot.lakehouse(*SALES_INPUTS, before=earlier)
    for run_number, failing_table in enumerate(
        [None, "orders", _SALES_MART, None], start=1
    ):
        if run_number == 2:
            _append_bronze(snapshot, lake, SALES_INPUTS, ~ingested_before(earlier))
        drill_lake = _FaultInjectingLakehouse(spark, lake.root, lake.env, failing_table)
        try:
            build_silver(drill_lake, SALES_INPUTS)
            build_gold(drill_lake, [GOLD_TABLES[_SALES_MART]])
        except PySparkException as error:
            if _DRILL_ERROR not in str(error):
                raise
        orders = (
            lake.silver("orders")
            .read()
            .selectExpr("date(order_purchase_timestamp) AS sale_date", "1 AS is_order")
        )
        combined_df = union_all([orders, lake.gold(_SALES_MART).read()])
        grouped_by_date = combined_df.groupBy(
            F.lit(run_number).alias("run_number"), "sale_date"
        )
        counts = F.count("is_order").alias("order_rows"), F.count_if(
            F.isnull("is_order")
        ).alias("mart_rows")
        sums = [
            F.sum(name).alias(name) for name in ("total_items_sold", "total_revenue")
        ]
        run_totals.append(materialize(grouped_by_date.agg(*counts, *sums)))
    return union_all(run_totals)


def record_run_history(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Run two refreshes, splitting the landing files at ``second_run_from``, and return the run history."""
    snapshot = Snapshot(spark, data_dir)
    is_first_run = F.col("modified_at") < second_run_from
    lake = snapshot.lakehouse(*RULES)
    for run_id, file_filter in {"1": is_first_run, "2": ~is_first_run}.items():
        refresh(
            lake,
            snapshot.manifest_file(snapshot.land_all(file_filter)),
            LoadOptions(run_id, arrivals=snapshot.arrivals()),
        )
    run_number = F.col("run_id").cast("int").alias("run_number")
    history_df = pipeline_runs(lake).read()
    return history_df.select(
        run_number,
        "layer_name",
        "table_name",
        "run_id",
        "status",
        "rows_written",
        "table_rows",
    )


def compare_environments(
    spark: SparkSession, data_dir: str, earlier: datetime = EARLIER_STATE_CUTOFF
) -> DataFrame:
    """Compare silver tables and marts between ``prod`` (rows ingested before ``earlier``) and ``test`` (all rows)."""
    snapshot = Snapshot(spark, data_dir)
    prod = snapshot.lakehouse(*RULES, env="prod", before=earlier)
    test = snapshot.lakehouse(*RULES, env="test")
    for build_layer in (build_silver, build_gold):
        run_concurrently(spark, build_layer, [prod, test])
    return comparison.compare_environments(prod, test).drop("schema_difference")


def _append_bronze(
    snapshot: Snapshot, lake: Lakehouse, datasets: Iterable[str], due: Column
) -> None:
    run_concurrently(
        lake.spark,
        lambda name: lake.bronze(name).append(snapshot.raw(name).filter(due)),
        datasets,
    )


class _FailingTable(Table):
    """A table that injects one failing task into each overwrite while the other tasks write their rows."""

    def overwrite(self, rows: DataFrame, partition_by: str | None = None) -> int:
        failing_df = self.spark.range(1, numPartitions=1).filter(
            F.assert_true(F.col("id") > 0, _DRILL_ERROR).isNull()
        )
        return super().overwrite(union_all([rows, failing_df.select()]), partition_by)


@dataclass(frozen=True)
class _FaultInjectingLakehouse(Lakehouse):
    failing: str | None = None

    def table(self, layer: str, name: str) -> Table:
        table = super().table(layer, name)
        return _FailingTable(self.spark, table.path) if name == self.failing else table
