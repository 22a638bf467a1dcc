"""Data quality checks, ingestion monitoring and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.columns import INGESTED_AT, RUN_ID, SOURCE_FILE
from shopstrata.functions.measures import PURCHASED_AT
from shopstrata.jobs.gold import GOLD_TABLES, build_gold
from shopstrata.jobs.quality import (
    quarantine_damaged_reviews,
    quarantine_invalid_items,
    run_quality_rules,
)
from shopstrata.plans import monitoring, quality, reconciliation
from shopstrata.plans.cleaning import RULES, clean_columns
from shopstrata.plans.details import ITEM_COLUMNS
from shopstrata.queries.snapshot import Snapshot, read_without_metadata


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality rules on the silver tables and return this run's stored results."""
    table_names = {rule.table_name for rule in quality.QUALITY_RULES}
    lake = Snapshot(spark, data_dir).lakehouse_with_silver(*table_names)
    return run_quality_rules(lake).drop("checked_at", RUN_ID)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned foreign keys for each relationship between silver tables."""
    fk_columns = {
        name: [fk.child_column for fk in quality.FOREIGN_KEYS if fk.child_table == name]
        for name in RULES
    }
    return quality.check_referential_integrity(
        Snapshot(spark, data_dir).cleaned(**fk_columns)
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys in each bronze table, and how many of them have conflicting values."""
    return quality.count_duplicate_key_conflicts(Snapshot(spark, data_dir).bronze())


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order items and return them with all their rejection reasons."""
    lake = Snapshot(spark, data_dir).lakehouse_with_silver(
        "order_items", "orders", "products", "sellers"
    )
    return (
        quarantine_invalid_items(lake)
        .read()
        .select(*ITEM_COLUMNS, SOURCE_FILE, "reasons")
    )


def quarantine_shifted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return bronze reviews where a line break truncated the record or shifted its columns."""
    quarantined_df = quarantine_damaged_reviews(
        Snapshot(spark, data_dir).lakehouse("order_reviews")
    ).read()
    return quarantined_df.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        INGESTED_AT,
        SOURCE_FILE,
        "reason",
    )


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments do not match their item prices plus freight."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=["order_status"],
        order_items=["price", "freight_value"],
        order_payments=["payment_value"],
    )
    return reconciliation.reconcile_order_payments(**silver)


def reconcile_sales_and_seller_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales and seller marts and break down the differences in their daily totals by cause."""
    lake = Snapshot(spark, data_dir).lakehouse_with_silver(
        "orders", "order_items", "products", "customers", "sellers"
    )
    report = GOLD_TABLES["reconcile_sales_and_seller_marts"]
    build_gold(lake, [GOLD_TABLES[name] for name in report.gold])
    return read_without_metadata(report.build(lake))


def audit_backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each logged load's row and file counts, which the legacy loader recorded as zero."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.audit_backfill_counts(
        snapshot.read("ingestion_audit_log"), snapshot.bronze()
    )


def audit_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive load failures and their recovery for each dataset."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.audit_outages(
        snapshot.read("ingestion_audit_log"), snapshot.bronze()
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per bronze table, flagging missing days and outliers relative to the previous week."""
    return monitoring.load_volume_anomalies(Snapshot(spark, data_dir).bronze())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days from purchase to first bronze ingestion for orders, items, payments and reviews."""
    bronze = Snapshot(spark, data_dir).bronze(monitoring.ORDER_DATASETS)
    return monitoring.late_arrivals(
        bronze, clean_columns(bronze["orders"], RULES["orders"], [PURCHASED_AT])
    )
