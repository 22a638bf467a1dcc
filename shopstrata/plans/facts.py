"""The four fact tables of the star schema, covering orders in any status.

Per-order metrics are aggregated and joined back rather than computed over a window, so that a skewed order with
many items, payments or reviews is never processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.measures import (
    SHIPPED_AT,
    round_to_cents,
    delivery_days,
    installments,
    late_flag,
    negative_flag,
    review_score,
    sale_date,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.details import PAYMENT_COLUMNS, build_order_lines


def fact_orders(
    orders: DataFrame,
    order_items: DataFrame,
    order_payments: DataFrame,
    order_reviews: DataFrame,
) -> DataFrame:
    """Build one row per order with item, payment and review aggregates and delivery metrics."""
    item_metrics = order_items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    payment_metrics = order_payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"), F.sum("payment_value").alias("total_paid")
    )
    review_metrics = order_reviews.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        F.avg(review_score()).alias("avg_review_score"),
    )
    fact = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        sale_date().alias("sale_date"),
        F.struct(
            delivery_days().alias("delivery_days"), late_flag().alias("is_delayed")
        ).alias("delivery"),
    )
    for metrics in (item_metrics, payment_metrics, review_metrics):
        fact = fact.join(metrics, "order_id", "left")
    zero_filled = fact.fillna(0, ["item_count", "payment_count", "review_count"])
    return zero_filled.select("*", "delivery.*").drop("delivery")


def fact_order_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build one row per item of a known order, with dimension keys and a late shipment flag."""
    return build_order_lines(orders, order_items).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_status",
        sale_date().alias("sale_date"),
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("line_total"),
        late_flag(SHIPPED_AT, "shipping_limit_date").alias("shipped_late"),
    )


def fact_payments(orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Build one row per payment of a known order, with its share of the order's total paid.

    The share is null unless that total rounds to at least one cent.
    """
    payments = order_payments.select(PAYMENT_COLUMNS)
    order_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    share = F.when(
        round_to_cents(F.col("paid")) > 0, F.col("payment_value") / F.col("paid")
    )
    return lookup_join(
        payments, _select_order_keys(orders).join(order_totals, "order_id"), "order_id"
    ).select(
        "order_id",
        "payment_sequential",
        "customer_id",
        "sale_date",
        "payment_type",
        installments().alias("installments"),
        "payment_value",
        share.alias("share_of_order"),
    )


def fact_reviews(orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Build one row per review of a known order, with score and response time, flagging one per order as the latest."""
    answered_micros = F.unix_micros("review_answer_timestamp")
    created_micros = F.unix_micros("review_creation_date")
    reviews = order_reviews.filter(F.col("review_id").isNotNull()).select(
        "review_id",
        "order_id",
        review_score().alias("review_score"),
        F.coalesce(F.trim("review_comment_message") != "", F.lit(False)).alias(
            "has_comment"
        ),
        F.call_function(
            "div", answered_micros - created_micros, F.lit(1_000_000)
        ).alias("answer_seconds"),
        (-answered_micros).alias("staleness"),
    )
    latest_first = F.struct(
        F.isnull("staleness").alias("unanswered"), "staleness", "review_id"
    )
    latest_ids = reviews.groupBy("order_id").agg(
        F.min(latest_first)["review_id"].alias("latest_id")
    )
    return lookup_join(
        reviews, _select_order_keys(orders).join(latest_ids, "order_id"), "order_id"
    ).select(
        "review_id",
        "order_id",
        "customer_id",
        "sale_date",
        "review_score",
        negative_flag(F.col("review_score")).alias("is_negative"),
        "has_comment",
        "answer_seconds",
        (F.col("review_id") == F.col("latest_id")).alias("is_latest"),
    )


def _select_order_keys(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "customer_id", sale_date().alias("sale_date"))
