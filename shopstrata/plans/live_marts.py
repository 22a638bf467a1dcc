"""Ledger-based payment and seller marts, maintained incrementally by streaming jobs.

Each mart has one function that converts signed rows to ledger entries, and one that aggregates all entries into the mart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.measures import PURCHASED_AT, installments, sale_date
from shopstrata.operators import ledger
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.details import filter_delivered

# Non-key input columns required by each mart.
PAYMENT_INPUTS = {
    "orders": (PURCHASED_AT,),
    "order_payments": ("payment_type", "payment_installments", "payment_value"),
}
SELLER_INPUTS = {
    "orders": ("order_status", PURCHASED_AT),
    "order_items": ("seller_id", "price", "freight_value"),
}

_PAYMENT_GROUPS = ("sale_date", "payment_type")
_SELLER_GROUPS = ("sale_date", "seller_id")


def payment_entries(orders: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Build ledger entries from signed order and payment rows."""
    amounts = {"amount": F.col("payment_value"), "installments": installments()}
    payments = _attach_sale_date(
        order_payments, PAYMENT_INPUTS["order_payments"], orders
    )
    return ledger.entries(payments, _PAYMENT_GROUPS, amounts)


def payment_mart(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries into ``mart_payment_behavior``."""
    return ledger.aggregate_balances(
        entries, _PAYMENT_GROUPS, ["amount", "installments"]
    ).selectExpr(
        *_PAYMENT_GROUPS,
        "row_count AS total_transactions",
        "amount_sum AS total_volume",
        "try_divide(installments_sum, installments_count) AS avg_installments",
    )


def seller_entries(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Build ledger entries from the signed rows of delivered orders and their items."""
    lines = _attach_sale_date(
        order_items,
        ["order_item_id", *SELLER_INPUTS["order_items"]],
        filter_delivered(orders),
    )
    amounts = {
        "units": F.when(F.col("order_item_id").isNotNull(), 1.0),
        "revenue": F.col("price"),
        "freight": F.col("freight_value"),
    }
    return ledger.entries(lines, _SELLER_GROUPS, amounts)


def seller_mart(entries: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate ledger entries into ``mart_seller_performance``."""
    totals = ledger.aggregate_balances(
        entries, _SELLER_GROUPS, ["units", "revenue", "freight"]
    )
    return lookup_join(
        totals, sellers.select("seller_id", "seller_state"), "seller_id"
    ).selectExpr(
        *_SELLER_GROUPS,
        "seller_state",
        "units_count AS items_dispatched",
        "revenue_sum AS total_revenue",
        "freight_sum AS total_freight_managed",
    )


def _attach_sale_date(
    df: DataFrame, columns: Sequence[str], orders: DataFrame
) -> DataFrame:
    """Add ``sale_date`` to signed rows from the order's matching before or after image, dropping unmatched rows."""
    join_keys = ["order_id", ledger.SIGN]
    return lookup_join(
        df.select(*join_keys, *columns),
        orders.select(*join_keys, sale_date().alias("sale_date")),
        join_keys,
    )
