"""Joined detail datasets that feed the marts, at item, order, payment or review grain.

Each join input is projected to the required columns, so that new source columns cannot cause name collisions.
No broadcast hints are used, since customers, products and sellers all grow with the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.measures import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from shopstrata.operators.joins import lookup_join

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    PURCHASED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
]
ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
]
PAYMENT_COLUMNS = [
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
]


def is_delivered() -> Column:
    """Return whether the order status is exactly ``delivered``; other spellings do not match."""
    return F.col("order_status") == "delivered"


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return the delivered orders, which are the ones that count as sales."""
    return orders.filter(is_delivered())


def build_order_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Join items to their orders, dropping orders without items and items without an order."""
    return lookup_join(
        _select_existing_columns(order_items, ITEM_COLUMNS),
        _select_existing_columns(orders, ORDER_COLUMNS),
        "order_id",
    )


def attach_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's category, which is null for an unknown product."""
    return lookup_join(
        df, products.select("product_id", "product_category_name"), "product_id", "left"
    )


def attach_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's state, which is null for an unknown customer."""
    return lookup_join(
        df, customers.select("customer_id", "customer_state"), "customer_id", "left"
    )


def attach_seller(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's state, dropping rows with no matching seller."""
    return lookup_join(df, sellers.select("seller_id", "seller_state"), "seller_id")


def build_sales_lines(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return delivered items enriched with customer state and product category.

    Customers are joined to orders rather than to items, which avoids an extra shuffle of the largest table.
    """
    orders_with_state = attach_customer(
        _select_existing_columns(filter_delivered(orders), ORDER_COLUMNS), customers
    )
    return attach_product(
        lookup_join(
            _select_existing_columns(order_items, ITEM_COLUMNS),
            orders_with_state,
            "order_id",
        ),
        products,
    )


def build_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's state to each order, dropping orders with no matching customer."""
    return lookup_join(
        _select_existing_columns(orders, ORDER_COLUMNS),
        customers.select("customer_id", "customer_state"),
        "customer_id",
    )


def enrich_payments(order_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's purchase timestamp to each payment, dropping payments with no matching order."""
    return lookup_join(
        order_payments.select(PAYMENT_COLUMNS),
        orders.select("order_id", PURCHASED_AT),
        "order_id",
    )


def enrich_reviews(
    order_reviews: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add order columns and customer state to each review, dropping reviews that lack an order or a customer."""
    reviews = order_reviews.select("review_id", "order_id", "review_score")
    return lookup_join(reviews, build_customer_orders(orders, customers), "order_id")


def build_seller_lines(
    sellers: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return delivered items enriched with seller state, dropping items with no matching seller."""
    return attach_seller(
        build_order_lines(filter_delivered(orders), order_items), sellers
    )


def _select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, since callers may omit those they do not need."""
    return df.select([name for name in columns if name in df.columns])
