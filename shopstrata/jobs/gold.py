"""Rebuild gold tables from their upstream tables.

To add a table, define a function in ``plans`` and register it in one of the groups below.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopstrata.columns import add_layer_timestamp
from shopstrata.models import forecast, zones
from shopstrata.plans import (
    buyers,
    dimensions,
    facts,
    inventory,
    logistics,
    marts,
    reconciliation,
    reviews,
    sales,
    sellers,
)
from shopstrata.session import run_concurrently
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.partitions import partition_by_sale_date
from shopstrata.sources.table import Table


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition, named after its ``plan``. Input tables are passed to the plan as keyword arguments."""

    plan: Callable[..., DataFrame]
    silver: Sequence[str] = ()
    gold: Sequence[str] = ()
    bronze: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.plan.__name__

    def inputs(self, lake: Lakehouse) -> dict[str, Table]:
        inputs_by_layer = {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
        }
        return {
            name: lake.table(layer, name)
            for layer, names in inputs_by_layer.items()
            for name in names
        }

    def build(self, lake: Lakehouse) -> Table:
        """Rebuild the table with :meth:`write` and return it."""
        self.write(lake)
        return lake.gold(self.name)

    def write(self, lake: Lakehouse) -> int:
        """Overwrite the table from its inputs and return the row count. Preserves any ``sale_date`` partitioning."""
        table = lake.gold(self.name)
        df = add_layer_timestamp(
            self.plan(
                **{name: source.read() for name, source in self.inputs(lake).items()}
            ),
            "gold",
        )
        if table.is_stored_by("sale_date"):
            return table.overwrite(partition_by_sale_date(df), "sale_date")
        return table.overwrite(df)


MARTS = (
    GoldTable(
        marts.mart_sales_performance, ("orders", "order_items", "products", "customers")
    ),
    GoldTable(marts.mart_logistics_performance, ("orders", "customers")),
    GoldTable(marts.mart_payment_behavior, ("order_payments", "orders")),
    GoldTable(
        marts.mart_customer_satisfaction, ("order_reviews", "orders", "customers")
    ),
    GoldTable(marts.mart_seller_performance, ("sellers", "order_items", "orders")),
)

STAR_SCHEMA = (
    GoldTable(dimensions.dim_date, ("orders",)),
    GoldTable(dimensions.dim_geography, ("geolocation",)),
    GoldTable(
        dimensions.dim_customer, ("customers", "orders"), gold=("dim_geography",)
    ),
    GoldTable(
        dimensions.dim_product, ("products", "category_translation", "order_items")
    ),
    GoldTable(
        dimensions.dim_seller, ("sellers", "order_items"), gold=("dim_geography",)
    ),
    GoldTable(
        facts.fact_orders, ("orders", "order_items", "order_payments", "order_reviews")
    ),
    GoldTable(facts.fact_order_items, ("orders", "order_items")),
    GoldTable(facts.fact_payments, ("orders", "order_payments")),
    GoldTable(facts.fact_reviews, ("orders", "order_reviews")),
)

REPORTS = (
    GoldTable(sales.sales_monthly_rollup, gold=("mart_sales_performance",)),
    GoldTable(sales.category_sales_trend, gold=("mart_sales_performance",)),
    GoldTable(sales.top_products_per_category, ("orders", "order_items", "products")),
    GoldTable(sales.products_bought_together, ("orders", "order_items")),
    GoldTable(
        sellers.seller_scorecard, ("orders", "order_items", "sellers", "order_reviews")
    ),
    GoldTable(
        sellers.seller_revenue_as_of_sale,
        ("orders", "order_items"),
        bronze=("raw_sellers",),
    ),
    GoldTable(reviews.reviews_by_lateness, ("orders", "order_reviews")),
    GoldTable(buyers.buyer_cohort_retention, ("orders", "customers")),
    GoldTable(buyers.buyer_segments, ("orders", "order_payments", "customers")),
    GoldTable(buyers.daily_buyer_sketches, ("orders", "customers")),
    GoldTable(buyers.approx_distinct_buyers, gold=("daily_buyer_sketches",)),
    GoldTable(buyers.resolve_buyer_identities, bronze=("raw_customers",)),
    GoldTable(
        logistics.freight_by_distance,
        ("orders", "order_items", "customers", "sellers"),
        ("dim_geography",),
    ),
    GoldTable(logistics.delivery_stage_hours, ("orders", "customers")),
    GoldTable(logistics.open_orders_daily, ("orders", "customers")),
    GoldTable(logistics.approx_delivery_percentiles, ("orders", "customers")),
    GoldTable(
        reconciliation.reconcile_order_payments,
        ("orders", "order_items", "order_payments"),
    ),
    GoldTable(
        reconciliation.reconcile_sales_and_seller_marts,
        ("orders", "order_items", "sellers"),
        gold=("mart_sales_performance", "mart_seller_performance"),
    ),
    GoldTable(zones.cluster_delivery_zones, ("customers",), gold=("dim_geography",)),
    GoldTable(forecast.forecast_category_sales, gold=("mart_sales_performance",)),
)

# Requires an additional dataset beyond the standard nine, with its own cleaning rule.
INVENTORY = (
    GoldTable(
        inventory.inventory_analytics,
        ("stock_receipts", "orders", "order_items", "products", "sellers"),
    ),
)

GOLD_GROUPS = {
    "marts": MARTS,
    "star_schema": STAR_SCHEMA,
    "reports": REPORTS,
    "inventory": INVENTORY,
}
GOLD_TABLES = {table.name: table for group in GOLD_GROUPS.values() for table in group}


def write_gold_table(lake: Lakehouse, name: str, df: DataFrame) -> Table:
    """Overwrite a gold table with ``df``, adding the gold processing timestamp."""
    table = lake.gold(name)
    table.overwrite(add_layer_timestamp(df, "gold"))
    return table


def group_by_build_stage(tables: Iterable[GoldTable]) -> list[list[GoldTable]]:
    """Group tables into stages for concurrent builds: first those without gold dependencies, then the rest."""
    tables = list(tables)
    return [
        [table for table in tables if bool(table.gold) == depends_on_gold]
        for depends_on_gold in (False, True)
    ]


def build_gold(lake: Lakehouse, tables: Iterable[GoldTable] = MARTS) -> None:
    """Overwrite gold tables stage by stage, building the tables within each stage concurrently."""
    for stage in group_by_build_stage(tables):
        run_concurrently(lake.spark, lambda table: table.build(lake), stage)
