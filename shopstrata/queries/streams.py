"""Queries that replay the full bronze history through the streaming jobs in consecutive batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstrata.queries.snapshot import Snapshot, read_without_metadata
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table
from shopstrata.streaming import marts, silver
from shopstrata.streaming.replay import replay_history


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of bronze rows into the silver orders table and return the result."""
    return _replay(
        spark,
        data_dir,
        lambda lake: silver.stream_into_silver(lake, "orders"),
        "orders",
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the SCD Type 2 history of customer addresses with each batch."""
    return _replay(
        spark,
        data_dir,
        lambda lake: silver.stream_into_history(lake, "customers"),
        "customers",
    )


def stream_new_geolocation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the geolocation stream, emitting each point when it first arrives."""
    return _replay(spark, data_dir, silver.stream_new_points, "geolocation")


def stream_order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each load in which an order has a new status."""
    return _replay(spark, data_dir, silver.stream_status_changes, "orders")


def stream_payment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the payment mart from a stream of payments and corrections. Orders are static."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse("orders")
    return read_without_metadata(
        replay_history(
            lake, snapshot.bronze(["order_payments"]), marts.stream_payment_mart
        )
    )


def stream_seller_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the seller mart from order and item streams, regardless of which side arrives first."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse_with_silver("sellers")
    return read_without_metadata(
        replay_history(
            lake, snapshot.bronze(["orders", "order_items"]), marts.stream_seller_mart
        )
    )


def stream_review_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of negative review responses over seven-day sliding windows."""
    return _replay(spark, data_dir, marts.stream_review_windows, "order_reviews")


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[[Lakehouse], Table], dataset: str
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return read_without_metadata(
        replay_history(snapshot.lakehouse(), snapshot.bronze([dataset]), job)
    )
