"""Queries that build the gold dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.measures import PURCHASED_AT, SHIPPED_AT
from shopstrata.jobs.gold import GOLD_TABLES, write_gold_table
from shopstrata.plans import dimensions, facts
from shopstrata.plans.cleaning import RULES
from shopstrata.plans.details import ITEM_COLUMNS, ORDER_COLUMNS, PAYMENT_COLUMNS
from shopstrata.queries.snapshot import Snapshot, read_without_metadata


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the first sale date to the last."""
    snapshot = Snapshot(spark, data_dir)
    return _publish(
        snapshot,
        "dim_date",
        dimensions.dim_date(**snapshot.cleaned(orders=[PURCHASED_AT])),
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension with one location, city and state per zip prefix."""
    lake = Snapshot(spark, data_dir).lakehouse_with_silver("geolocation")
    return read_without_metadata(GOLD_TABLES["dim_geography"].build(lake))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with coordinates, adding inferred members for customers found only in orders."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        customers=[
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ],
        orders=["customer_id"],
    )
    return _publish(
        snapshot,
        "dim_customer",
        dimensions.dim_customer(**silver, dim_geography=snapshot.locations()),
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with English category names and product volume.

    Products found only in order items are added as inferred members.
    """
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        products=["product_category_name", *RULES["products"].doubles],
        category_translation=["product_category_name_english"],
        order_items=["product_id"],
    )
    return _publish(snapshot, "dim_product", dimensions.dim_product(**silver))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension with coordinates, adding inferred members for sellers found only in order items."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        sellers=["seller_zip_code_prefix", "seller_city", "seller_state"],
        order_items=["seller_id"],
    )
    return _publish(
        snapshot,
        "dim_seller",
        dimensions.dim_seller(**silver, dim_geography=snapshot.locations()),
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with item, payment and review totals and the delivery outcome."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        orders=ORDER_COLUMNS,
        order_items=["price", "freight_value"],
        order_payments=["payment_value"],
        order_reviews=["order_id", "review_score"],
    )
    return _publish(snapshot, "fact_orders", facts.fact_orders(**silver))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table with dimension keys and a late shipment flag."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        orders=["customer_id", "order_status", PURCHASED_AT, SHIPPED_AT],
        order_items=ITEM_COLUMNS,
    )
    return _publish(snapshot, "fact_order_items", facts.fact_order_items(**silver))


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table with dimension keys and each payment's share of its order."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        orders=["customer_id", PURCHASED_AT], order_payments=PAYMENT_COLUMNS
    )
    return _publish(snapshot, "fact_payments", facts.fact_payments(**silver))


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table with dimension keys, score and response time, flagging each order's latest review."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        orders=["customer_id", PURCHASED_AT],
        order_reviews=[
            "order_id",
            "review_score",
            "review_comment_message",
            *RULES["order_reviews"].timestamps,
        ],
    )
    return _publish(snapshot, "fact_reviews", facts.fact_reviews(**silver))


def _publish(snapshot: Snapshot, name: str, rows: DataFrame) -> DataFrame:
    return read_without_metadata(write_gold_table(snapshot.lakehouse(), name, rows))
