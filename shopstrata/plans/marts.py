"""The five daily marts.

To keep join inputs small, IDs are packed, purchase timestamps are truncated to dates, and IDs that are only
counted are reduced to null indicators.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.functions.measures import (
    PURCHASED_AT,
    delivery_days,
    installments,
    late_flag,
    negative_flag,
    review_score,
    sale_date,
)
from shopstrata.plans import details

# Non-key input columns required by the sales mart, for jobs that compute it directly from bronze.
SALES_INPUTS = {
    "orders": ("customer_id", "order_status", PURCHASED_AT),
    "order_items": ("product_id", "price", "freight_value"),
    "products": ("product_category_name",),
    "customers": ("customer_state",),
}

# Key columns that define the grain of each mart.
MART_KEYS = {
    "mart_sales_performance": ("sale_date", "product_category_name", "customer_state"),
    "mart_logistics_performance": ("sale_date", "customer_state"),
    "mart_payment_behavior": ("sale_date", "payment_type"),
    "mart_customer_satisfaction": ("sale_date", "customer_state"),
    "mart_seller_performance": ("sale_date", "seller_id"),
}


def aggregate_daily(
    rows: DataFrame, dimensions: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate by purchase date and ``dimensions``. Nulls form their own group; days without data are omitted."""
    grouped = rows.groupBy(sale_date().alias("sale_date"), *dimensions)
    return grouped.agg(*[measure.alias(name) for name, measure in measures.items()])


def mart_sales_performance(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate items sold, revenue and freight for delivered orders, by day, category and customer state.

    Each item counts as one unit, even if its price could not be parsed. Revenue excludes freight.
    """
    items = _reduce_to_null_indicator(order_items, "order_item_id")
    return aggregate_daily(
        details.build_sales_lines(
            *map(
                pack_ids,
                (_truncate_to_purchase_date(orders), items, products, customers),
            )
        ),
        ["product_category_name", "customer_state"],
        total_items_sold=F.count("order_item_id"),
        total_revenue=F.sum("price"),
        total_freight=F.sum("freight_value"),
    )


def mart_logistics_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate delivered orders, average delivery time and late deliveries, by day and customer state.

    An order without a delivery time is counted in the total, treated as not late and excluded from the average.
    """
    delivered = _reduce_to_null_indicator(
        _truncate_to_purchase_date(details.filter_delivered(orders)), "order_id"
    )
    return aggregate_daily(
        details.build_customer_orders(pack_ids(delivered), pack_ids(customers)),
        ["customer_state"],
        total_orders=F.count("order_id"),
        avg_delivery_days=F.avg(delivery_days()),
        total_delayed_orders=F.count_if(late_flag()),
    )


def mart_payment_behavior(order_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payment count, volume and average installments for orders in any status, by day and payment type.

    An order with two payments counts as two transactions.
    """
    return aggregate_daily(
        details.enrich_payments(
            pack_ids(order_payments), pack_ids(_truncate_to_purchase_date(orders))
        ),
        ["payment_type"],
        total_transactions=F.count("*"),
        total_volume=F.sum("payment_value"),
        avg_installments=F.avg(installments()),
    )


def mart_customer_satisfaction(
    order_reviews: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate review count, average score and negative reviews for orders in any status, by day and customer state.

    A review without a score is counted in the total, treated as not negative and excluded from the average.
    """
    return aggregate_daily(
        details.enrich_reviews(
            *map(
                pack_ids, (order_reviews, _truncate_to_purchase_date(orders), customers)
            )
        ),
        ["customer_state"],
        total_reviews=F.count("review_id"),
        avg_review_score=F.avg(review_score()),
        negative_reviews=F.count_if(negative_flag(review_score())),
    )


def mart_seller_performance(
    sellers: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate items dispatched, revenue and freight for delivered orders, by day and known seller.

    To avoid join skew, sellers are joined after aggregation, when each has at most one row per day.
    """
    measures = {
        "items_dispatched": F.count("order_item_id"),
        "total_revenue": F.sum("price"),
        "total_freight_managed": F.sum("freight_value"),
    }
    delivered = _truncate_to_purchase_date(details.filter_delivered(orders))
    items = _reduce_to_null_indicator(order_items, "order_item_id")
    daily_totals = aggregate_daily(
        details.build_order_lines(pack_ids(delivered), pack_ids(items)),
        ["seller_id"],
        **measures
    )
    totals_with_state = unpack_ids(
        details.attach_seller(daily_totals, pack_ids(sellers))
    )
    return totals_with_state.select("sale_date", "seller_id", "seller_state", *measures)


def _truncate_to_purchase_date(orders: DataFrame) -> DataFrame:
    """Truncate the purchase timestamp to a date."""
    return orders.withColumn(PURCHASED_AT, sale_date())


def _reduce_to_null_indicator(rows: DataFrame, name: str) -> DataFrame:
    """Replace non-null values in column ``name`` with ``True``, preserving nulls."""
    return rows.withColumn(name, F.when(F.isnotnull(name), True))
