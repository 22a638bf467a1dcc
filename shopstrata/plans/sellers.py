"""Seller reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import (
    PURCHASED_AT,
    round_to_cents,
    late_flag,
    month_start,
)
from shopstrata.operators.history import EFFECTIVE_START, build_scd2_history
from shopstrata.operators.joins import as_of_join, lookup_join
from shopstrata.operators.ranking import rank_descending
from shopstrata.plans.details import filter_delivered, build_order_lines
from shopstrata.plans.reviews import mean_score, aggregate_reviews_by_order
from shopstrata.scratch import materialize


def seller_scorecard(
    orders: DataFrame,
    order_items: DataFrame,
    sellers: DataFrame,
    order_reviews: DataFrame,
) -> DataFrame:
    """Summarize each seller's delivered sales, late orders and reviews, ranked by revenue.

    Items are pre-aggregated to one row per seller and order, so an order or review counts once per seller.
    """
    order_metrics = (
        filter_delivered(orders)
        .select("order_id", late_flag().alias("is_delayed"))
        .join(aggregate_reviews_by_order(order_reviews), "order_id", "left")
    )
    seller_orders = order_items.groupBy("seller_id", "order_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("amount")
    )
    totals = (
        lookup_join(seller_orders, order_metrics, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            round_to_cents(F.sum("amount")).alias("revenue"),
            F.count("*").alias("order_count"),
            F.count_if("is_delayed").alias("delayed_orders"),
            F.coalesce(F.sum("reviews"), F.lit(0)).alias("review_count"),
            mean_score().alias("avg_review_score"),
        )
    )
    scorecards = materialize(
        sellers.select("seller_id", "seller_state").join(totals, "seller_id")
    )
    return rank_descending(scorecards, "revenue", "revenue_rank")


def seller_revenue_as_of_sale(
    orders: DataFrame, order_items: DataFrame, raw_sellers: DataFrame
) -> DataFrame:
    """Aggregate monthly delivered revenue by the seller's state as of the purchase time."""
    current_state = F.max_by("seller_state", EFFECTIVE_START).over(
        Window.partitionBy("seller_id")
    )
    state_history = build_scd2_history(
        raw_sellers, "seller_id", ["seller_state"]
    ).select(
        "seller_id",
        EFFECTIVE_START,
        F.col("seller_state").alias("state_at_sale"),
        (~F.col("seller_state").eqNullSafe(current_state)).alias("has_moved"),
    )
    sales = build_order_lines(filter_delivered(orders), order_items).select(
        "seller_id", PURCHASED_AT, "price"
    )
    return (
        as_of_join(sales, state_history, "seller_id", PURCHASED_AT, EFFECTIVE_START)
        .groupBy(month_start(PURCHASED_AT).alias("sale_month"), "state_at_sale")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("price").alias("total_revenue"),
            F.count_if("has_moved").alias("moved_items"),
        )
    )
