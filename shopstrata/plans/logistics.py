"""Delivery performance reports."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.geo import great_circle_km
from shopstrata.functions.measures import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    delivery_days,
    late_flag,
    month_start,
    sale_date,
)
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.plans.details import build_customer_orders, filter_delivered
from shopstrata.plans.dimensions import with_coordinates
from shopstrata.scratch import materialize

STATE = "customer_state"

MILESTONES = (PURCHASED_AT, "order_approved_at", SHIPPED_AT, DELIVERED_AT)
STAGES = ("avg_approval_hours", "avg_handling_hours", "avg_transit_hours")

DISTANCE_BUCKET_KM = 250
PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def geocode_parties(
    parties: DataFrame, role: str, dim_geography: DataFrame
) -> DataFrame:
    """Return the ID, state and coordinates (as ``<role>_position``) of each ``customer`` or ``seller``."""
    addresses = parties.select(f"{role}_id", f"{role}_state", f"{role}_zip_code_prefix")
    return with_coordinates(addresses, f"{role}_zip_code_prefix", dim_geography).select(
        f"{role}_id",
        f"{role}_state",
        F.struct("latitude", "longitude").alias(f"{role}_position"),
    )


def freight_by_distance(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Aggregate freight, delivery time and late items by seller-to-customer distance, in 250 km buckets."""
    deliveries = filter_delivered(orders).select(
        "order_id",
        "customer_id",
        delivery_days().alias("days"),
        late_flag().alias("is_delayed"),
    )
    deliveries = lookup_join(
        deliveries,
        geocode_parties(customers, "customer", dim_geography),
        "customer_id",
        "left",
    )
    items = lookup_join(
        order_items.select("order_id", "seller_id", "freight_value"),
        deliveries,
        "order_id",
    )
    routes = lookup_join(
        items, geocode_parties(sellers, "seller", dim_geography), "seller_id", "left"
    ).withColumn(
        "distance",
        great_circle_km(F.col("seller_position"), F.col("customer_position")),
    )
    distance_bucket = (
        F.floor(F.col("distance") / DISTANCE_BUCKET_KM) * DISTANCE_BUCKET_KM
    ).cast("int")
    return routes.groupBy(distance_bucket.alias("band_start_km")).agg(
        F.count("*").alias("item_count"),
        F.avg("distance").alias("avg_distance_km"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg("days").alias("avg_delivery_days"),
        F.count_if("is_delayed").alias("delayed_items"),
    )


def approx_delivery_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute approximate percentiles of purchase-to-delivery time in seconds, by customer state."""
    deliveries = build_customer_orders(
        filter_delivered(orders).dropna(subset=[PURCHASED_AT, DELIVERED_AT]), customers
    )
    delivery_seconds = F.timestamp_diff("SECOND", PURCHASED_AT, DELIVERED_AT)
    estimates = F.percentile_approx(
        delivery_seconds, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return deliveries.groupBy(STATE).agg(
        F.count("*").alias("order_count"),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def delivery_stage_hours(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the average hours per delivery stage, by month, customer state and late delivery flag.

    The stages are purchase to approval, approval to shipment, and shipment to delivery. Each average
    excludes orders whose start or end timestamp for that stage is null, or whose duration is negative.
    """
    deliveries = filter_delivered(orders).select(
        "customer_id", ESTIMATED_DELIVERY_AT, *MILESTONES
    )
    durations = [
        (F.col(end).cast("double") - F.col(start).cast("double")) / 3600
        for start, end in pairwise(MILESTONES)
    ]
    avg_durations = [
        F.avg(F.when(hours >= 0, hours)).alias(stage)
        for stage, hours in zip(STAGES, durations, strict=True)
    ]
    return (
        lookup_join(deliveries, customers.select("customer_id", STATE), "customer_id")
        .groupBy(
            month_start(PURCHASED_AT).alias("sale_month"),
            STATE,
            late_flag().alias("is_delayed"),
        )
        .agg(F.count("*").alias("order_count"), *avg_durations)
    )


def open_orders_daily(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute end-of-day open and overdue order counts and the oldest open order's age, by customer state.

    To avoid exploding orders into one row per day, each order contributes +1 when it opens and -1 when it is
    delivered. A running sum of these deltas per state gives the backlog.
    """
    state_window = Window.partitionBy(STATE).orderBy("backlog_date")
    deltas = _compute_backlog_deltas(
        build_customer_orders(filter_delivered(orders), customers).filter(
            delivery_days() > 0
        )
    )

    # A daily cohort is the oldest from the time all earlier cohorts are delivered until its own last delivery.
    prior_open_until = F.max("open_until").over(
        state_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = deltas.withColumn(
        "oldest_from", F.greatest("backlog_date", prior_open_until)
    ).filter("oldest_from < open_until")
    days_as_oldest = F.explode(F.sequence("oldest_from", F.date_sub("open_until", 1)))
    oldest_by_day = intervals.withColumnRenamed("backlog_date", "oldest").select(
        STATE, "oldest", days_as_oldest.alias("day")
    )

    return (
        union_all([deltas, oldest_by_day.withColumnRenamed("day", "backlog_date")])
        .groupBy(STATE, "backlog_date")
        .agg(
            F.sum("opening").alias("opening"),
            F.sum("overdue").alias("overdue"),
            F.min("oldest").alias("oldest"),
        )
        .select(
            "backlog_date",
            STATE,
            F.sum("opening").over(state_window).alias("open_orders"),
            F.sum("overdue").over(state_window).alias("overdue_orders"),
            F.datediff("backlog_date", "oldest").alias("oldest_order_days"),
        )
        .filter(F.col("open_orders") > 0)
    )


def _compute_backlog_deltas(deliveries: DataFrame) -> DataFrame:
    """Compute open and overdue order deltas per state and day, plus the last delivery date of that day's orders."""
    cohorts = deliveries.groupBy(
        STATE,
        sale_date().alias("opened"),
        F.to_date(DELIVERED_AT).alias("closed"),
        F.to_date(ESTIMATED_DELIVERY_AT).alias("due"),
    ).agg(F.count("*").alias("orders"))
    deltas = cohorts.withColumn(
        "late", F.expr("IF(due < closed, orders, 0)")
    ).selectExpr(
        STATE,
        """stack(3,
            opened,                 orders,     0L,     closed,
            greatest(opened, due),  0L,         late,   NULL,
            closed,                 -orders,    -late,  NULL
        ) AS (backlog_date, opening, overdue, open_until)""",
    )
    return materialize(
        deltas.groupBy(STATE, "backlog_date").agg(
            F.sum("opening").alias("opening"),
            F.sum("overdue").alias("overdue"),
            F.max("open_until").alias("open_until"),
        )
    )
