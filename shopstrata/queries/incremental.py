"""Upserts, change feeds and SCD2 histories. Each starts from a point-in-time state and applies later loads."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.columns import INGESTED_AT, MERGE_ACTION, MERGE_ID
from shopstrata.jobs import merge, sales_mart
from shopstrata.operators.history import VERSION
from shopstrata.operators.joins import join_null_safe
from shopstrata.plans.cleaning import RULES, apply_defaults_and_casts
from shopstrata.plans.details import ITEM_COLUMNS
from shopstrata.plans.marts import SALES_INPUTS
from shopstrata.queries.snapshot import Snapshot, ingested_before, read_without_metadata
from shopstrata.scratch import materialize


def upsert_order_items(
    spark: SparkSession,
    data_dir: str,
    batch_from: datetime = datetime(2024, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Write the silver items as of ``batch_from``, upsert later rows, and return each item with its merge action."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.lakehouse().silver("order_items")
    rule = RULES["order_items"]
    items = apply_defaults_and_casts(snapshot.raw("order_items"), rule)
    merge.upsert(target, items.filter(ingested_before(batch_from)), rule.keys, "target")
    merge.upsert(target, items.filter(~ingested_before(batch_from)), rule.keys, "batch")
    action = F.when(F.col(MERGE_ID) == "batch", F.col(MERGE_ACTION)).otherwise(
        "untouched"
    )
    return target.read().select(
        *ITEM_COLUMNS, INGESTED_AT, action.alias("merge_action")
    )


def capture_order_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Write the change feed of the silver orders from ``since`` onward, and summarize each change."""
    change_feed = merge.capture_changes(
        Snapshot(spark, data_dir).lakehouse("orders"), "orders", since
    )
    return change_feed.read().selectExpr(
        "order_id",
        "change_type",
        "old_values.order_status AS old_status",
        "new_values.order_status AS new_status",
        "changed_columns",
    )


def scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of customer addresses from all loads."""
    return read_without_metadata(
        merge.rebuild_history(
            Snapshot(spark, data_dir).lakehouse("customers"), "customers"
        )
    )


def scd2_products_merge(
    spark: SparkSession,
    data_dir: str,
    batches_from: Sequence[datetime] = (
        datetime(2024, 7, 1, tzinfo=UTC),
        datetime(2024, 10, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Write the initial SCD Type 2 product history, then merge one batch per cutoff in ``batches_from``."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse()
    pending_rows = snapshot.raw("products")
    for cutoff in sorted(batches_from):
        merge.merge_into_history(
            lake, "products", pending_rows.filter(ingested_before(cutoff))
        )
        pending_rows = pending_rows.filter(~ingested_before(cutoff))
    return read_without_metadata(
        merge.merge_into_history(lake, "products", pending_rows)
    ).drop(VERSION)


def refresh_sales_mart_incrementally(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 12, 29, tzinfo=UTC),
) -> DataFrame:
    """Build the sales mart as of ``since``, refresh it, and return it with each group's previous item count."""
    lake = Snapshot(spark, data_dir).lakehouse(*SALES_INPUTS)
    group_keys = ["sale_date", "product_category_name", "customer_state"]
    initial_mart = sales_mart.refresh_sales_mart(lake, before=since).read()
    previous_counts = materialize(
        initial_mart.selectExpr(*group_keys, "total_items_sold AS previous_items_sold")
    )
    return join_null_safe(
        read_without_metadata(sales_mart.refresh_sales_mart(lake)),
        previous_counts,
        group_keys,
        "left",
    )
