"""Control totals and reconciliation reports that explain discrepancies between tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.measures import round_to_cents
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.plans.details import filter_delivered, build_order_lines
from shopstrata.plans.marts import aggregate_daily

# The count and value columns used to compare each mart across runs or environments.
CONTROL_MEASURES = {
    "mart_sales_performance": ("total_items_sold", "total_revenue"),
    "mart_logistics_performance": ("total_orders", "total_delayed_orders"),
    "mart_payment_behavior": ("total_transactions", "total_volume"),
    "mart_customer_satisfaction": ("total_reviews", "negative_reviews"),
    "mart_seller_performance": ("items_dispatched", "total_revenue"),
}


def mart_control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and the sums of both control measures for each mart and sale date."""

    def compute_totals(name: str) -> DataFrame:
        count_column, value_column = CONTROL_MEASURES[name]
        grouped = marts[name].groupBy(F.lit(name).alias("mart_name"), "sale_date")
        return grouped.agg(
            F.count("*").alias("mart_rows"),
            F.sum(count_column).alias("total_count"),
            F.sum(value_column).cast("double").alias("total_value"),
        )

    return union_all(map(compute_totals, marts))


def reconcile_order_payments(
    orders: DataFrame, order_items: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Return orders whose payments do not match their prices plus freight, with the first reason that applies."""
    item_totals = order_items.groupBy("order_id").agg(
        F.sum(F.zeroifnull("price") + F.zeroifnull("freight_value")).alias("due"),
        F.bool_or(F.isnull("price") | F.isnull("freight_value")).alias(
            "item_unreadable"
        ),
    )
    payment_totals = order_payments.groupBy("order_id").agg(
        F.sum(F.zeroifnull("payment_value")).alias("paid"),
        F.bool_or(F.isnull("payment_value")).alias("payment_unreadable"),
    )
    amount_due = round_to_cents(F.col("due"))
    amount_paid = round_to_cents(F.col("paid"))
    difference = round_to_cents(amount_paid - amount_due)
    mismatch_reason = (
        F.when(F.isnull("due"), "no_items")
        .when(F.isnull("paid"), "no_payments")
        .when(
            F.col("item_unreadable") | F.col("payment_unreadable"), "unreadable_amount"
        )
        .when(difference < 0, "underpaid")
        .when(difference > 0, "overpaid")
    )
    valid_orders = orders.filter(F.col("order_id").isNotNull()).select(
        "order_id", "order_status"
    )
    balances = valid_orders.join(item_totals, "order_id", "left").join(
        payment_totals, "order_id", "left"
    )
    return balances.select(
        *valid_orders.columns,
        amount_due.alias("amount_due"),
        amount_paid.alias("amount_paid"),
        difference.alias("difference"),
        mismatch_reason.alias("finding"),
    ).filter(F.col("finding").isNotNull())


def reconcile_sales_and_seller_marts(
    mart_sales_performance: DataFrame,
    mart_seller_performance: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Return daily totals for both marts and for items with no matching seller, which the seller mart omits.

    The unmatched totals are computed from silver rather than by subtraction, so a day that does not
    reconcile indicates a stale mart.
    """
    unmatched_items = lookup_join(
        order_items, sellers.select("seller_id"), "seller_id", "anti"
    )
    sales_totals = mart_sales_performance.select(
        "sale_date", "total_items_sold", "total_revenue"
    )
    seller_totals = mart_seller_performance.select(
        "sale_date", "items_dispatched", "total_revenue"
    )
    totals_by_source = [
        sales_totals.toDF("sale_date", "sales_items", "sales_revenue"),
        seller_totals.toDF("sale_date", "seller_items", "seller_revenue"),
        aggregate_daily(
            build_order_lines(filter_delivered(orders), unmatched_items),
            [],
            unmatched_items=F.count("order_item_id"),
            unmatched_revenue=F.sum("price"),
        ),
    ]
    sources = ("sales", "seller", "unmatched")
    return (
        union_all(totals_by_source)
        .groupBy("sale_date")
        .agg(
            *[
                F.zeroifnull(F.sum(f"{source}_items")).alias(f"{source}_items")
                for source in sources
            ],
            *[
                round_to_cents(F.sum(f"{source}_revenue")).alias(f"{source}_revenue")
                for source in sources
            ],
        )
    )
