"""Queries that build the five daily marts from stored silver tables and return their detail rows for drill-down."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.measures import PURCHASED_AT
from shopstrata.jobs.gold import GOLD_TABLES
from shopstrata.plans import details
from shopstrata.plans.details import ITEM_COLUMNS, ORDER_COLUMNS, PAYMENT_COLUMNS
from shopstrata.plans.marts import SALES_INPUTS
from shopstrata.queries.snapshot import Snapshot, read_without_metadata
from shopstrata.sources.lakehouse import DEFAULT_ENVIRONMENT


def mart_sales_performance(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return daily items sold, revenue and freight for delivered orders, by category and customer state."""
    return _rebuild_mart(spark, data_dir, "mart_sales_performance", env)


def mart_logistics_performance(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return daily delivered orders, mean delivery time and late deliveries, by customer state."""
    return _rebuild_mart(spark, data_dir, "mart_logistics_performance", env)


def mart_payment_behavior(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return daily payment count, volume and mean installments, by payment type."""
    return _rebuild_mart(spark, data_dir, "mart_payment_behavior", env)


def mart_customer_satisfaction(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return daily review count, mean score and negative reviews, by customer state."""
    return _rebuild_mart(spark, data_dir, "mart_customer_satisfaction", env)


def mart_seller_performance(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return daily items dispatched, revenue and freight for delivered orders, by seller."""
    return _rebuild_mart(spark, data_dir, "mart_seller_performance", env)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that feed the sales mart, each with its order, customer state and category."""
    columns = SALES_INPUTS | {"orders": ORDER_COLUMNS, "order_items": ITEM_COLUMNS}
    return details.build_sales_lines(**Snapshot(spark, data_dir).cleaned(**columns))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered orders that feed the logistics mart, each with its customer's state."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=ORDER_COLUMNS, customers=["customer_state"]
    )
    return details.filter_delivered(details.build_customer_orders(**silver))


def dated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that feed the payment mart, each with its order's purchase time."""
    silver = Snapshot(spark, data_dir).cleaned(
        order_payments=PAYMENT_COLUMNS, orders=[PURCHASED_AT]
    )
    return details.enrich_payments(**silver)


def located_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that feed the satisfaction mart, each with its order and customer state."""
    silver = Snapshot(spark, data_dir).cleaned(
        order_reviews=["order_id", "review_score"],
        orders=ORDER_COLUMNS,
        customers=["customer_state"],
    )
    return details.enrich_reviews(**silver)


def seller_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that feed the seller mart, each with its order and its seller's state."""
    silver = Snapshot(spark, data_dir).cleaned(
        sellers=["seller_state"], order_items=ITEM_COLUMNS, orders=ORDER_COLUMNS
    )
    return details.build_seller_lines(**silver)


def _rebuild_mart(spark: SparkSession, data_dir: str, name: str, env: str) -> DataFrame:
    mart = GOLD_TABLES[name]
    return read_without_metadata(
        mart.build(
            Snapshot(spark, data_dir).lakehouse_with_silver(*mart.silver, env=env)
        )
    )
