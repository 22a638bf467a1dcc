"""Buyer reports. A buyer (``customer_unique_id``) may have several accounts (``customer_id``)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import (
    PURCHASED_AT,
    round_to_cents,
    month_start,
    sale_date,
)
from shopstrata.operators.components import connected_components
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.sketches import distinct_sketch
from shopstrata.plans.details import filter_delivered
from shopstrata.scratch import materialize

BUYER_KEY = "customer_unique_id"
ACTIVE_DAYS = 90
TRAILING_DAYS = 30


def buyer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts, defined by the month of each buyer's first delivered order."""
    activity = (
        _select_purchases(filter_delivered(orders), customers)
        .groupBy(BUYER_KEY, month_start(PURCHASED_AT).alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY)))
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.sum("count").alias("order_count"), F.count("*").alias("active_buyers"))
    )
    cohort_buyers = F.min_by("active_buyers", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    return activity.withColumns(
        {
            "cohort_buyers": cohort_buyers,
            "retention": F.col("active_buyers") / cohort_buyers,
        }
    )


def buyer_segments(
    orders: DataFrame, order_payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value (RFM) from delivered orders, and assign a segment.

    Recency is measured from the latest sale date of any order. Within ``ACTIVE_DAYS``, a buyer is ``new`` with one
    order and ``loyal`` with more; beyond that, ``lapsed`` with one and ``at_risk`` with more.
    """
    dated_orders = orders.filter(F.col(PURCHASED_AT).isNotNull())
    payment_totals = order_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    accounts = (
        filter_delivered(dated_orders)
        .select("order_id", "customer_id", sale_date().alias("sale_date"))
        .join(payment_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            F.count("*").alias("orders"),
            F.sum("paid").alias("paid"),
        )
    )
    buyers = (
        accounts.join(
            customers.select("customer_id", BUYER_KEY).dropna(), "customer_id"
        )
        .groupBy(BUYER_KEY)
        .agg(
            F.max("last_sale").alias("last_sale_date"),
            F.sum("orders").alias("order_count"),
            round_to_cents(F.sum("paid")).alias("total_paid"),
        )
        .withColumn(
            "recency_days",
            F.datediff(dated_orders.agg(F.max(sale_date())).scalar(), "last_sale_date"),
        )
    )
    is_active = F.col("recency_days") <= ACTIVE_DAYS
    is_repeat_buyer = F.col("order_count") > 1
    segment = (
        F.when(is_active & is_repeat_buyer, "loyal")
        .when(is_active, "new")
        .when(is_repeat_buyer, "at_risk")
    )
    return buyers.withColumn("segment", segment.otherwise("lapsed"))


def daily_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of buyers per sale date, across all order statuses."""
    return (
        _select_purchases(orders, customers)
        .groupBy(sale_date().alias("sale_date"))
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch(F.col(BUYER_KEY)).alias("buyers"),
        )
    )


def approx_distinct_buyers(daily_buyer_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct buyers for each sale date.

    Only the daily sketches are read, so the cost scales with the number of days rather than the number of orders.
    """
    window_end_dates = F.sequence(
        "sale_date", F.date_add("sale_date", TRAILING_DAYS - 1)
    )
    trailing_counts = (
        daily_buyer_sketches.select(
            F.explode(window_end_dates).alias("sale_date"), "buyers"
        )
        .groupBy("sale_date")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "approx_buyers_30_days"
            )
        )
    )
    cumulative_sketch = F.hll_union_agg("buyers").over(Window.orderBy("sale_date"))
    return daily_buyer_sketches.join(trailing_counts, "sale_date").select(
        "sale_date",
        "order_count",
        F.hll_sketch_estimate("buyers").alias("approx_buyers"),
        "approx_buyers_30_days",
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_buyers_to_date"),
    )


def resolve_buyer_identities(raw_customers: DataFrame) -> DataFrame:
    """Group accounts into connected components based on the buyer IDs they have ever shared.

    Nodes are buyer IDs, and only accounts that were merged into another buyer create edges. The iterative
    step therefore processes just the few merged accounts, while all others only go through regular joins.
    """
    has_account = F.col("customer_id").isNotNull()
    memberships = materialize(
        raw_customers.filter(has_account).select("customer_id", BUYER_KEY).distinct()
    )
    accounts = memberships.groupBy("customer_id").agg(F.min(BUYER_KEY).alias("node"))
    edges = lookup_join(memberships, accounts, "customer_id").select(
        "node", F.col(BUYER_KEY).alias("neighbour")
    )
    components = materialize(connected_components(edges))
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("buyer_ids")
    )

    members = lookup_join(
        accounts.filter(F.col("node").isNotNull()), components, "node", "left"
    ).select("customer_id", F.coalesce("component", "node").alias("component"))
    groups = (
        members.groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"), F.count("*").alias("group_accounts")
        )
        .join(component_sizes, "component", "left")
    )
    resolved_accounts = lookup_join(members, groups, "component").select(
        "customer_id",
        "group_id",
        "group_accounts",
        F.coalesce("buyer_ids", F.lit(1)).alias("group_buyer_ids"),
    )
    without_buyer = accounts.filter(F.col("node").isNull()).selectExpr(
        "customer_id", "customer_id", "1L", "0L"
    )
    return resolved_accounts.union(without_buyer)


def _select_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the buyer and purchase time of each order, excluding orders that lack either."""
    buyers = customers.select("customer_id", BUYER_KEY).dropna()
    return lookup_join(
        orders.select("customer_id", PURCHASED_AT).dropna(), buyers, "customer_id"
    )
