"""Tests for the shuffle volume of the gold marts."""

import pytest

from shopstrata.jobs.gold import GOLD_TABLES
from shopstrata.plans.cleaning import RULES, apply_defaults_and_casts
from shopstrata.scratch import materialize
from tests.volumes import ROW_COUNT, generate_bronze_rows, shuffling_at_most


@pytest.mark.parametrize(
    ("name", "count", "bytes_per_row"),
    [
        ("mart_sales_performance", "total_items_sold", 220),
        ("mart_logistics_performance", "total_orders", 70),
        ("mart_payment_behavior", "total_transactions", 55),
        ("mart_customer_satisfaction", "total_reviews", 130),
        ("mart_seller_performance", "items_dispatched", 160),
    ],
)
def test_marts_join_on_packed_ids_within_shuffle_budget(
    spark, name, count, bytes_per_row
):
    table_spec = GOLD_TABLES[name]
    silver_tables = {
        source: materialize(
            apply_defaults_and_casts(generate_bronze_rows(spark, source), RULES[source])
        )
        for source in table_spec.silver
    }
    with shuffling_at_most(spark, bytes_per_row):
        mart_df = table_spec.plan(**silver_tables)
        assert sum(mart_df.toArrow()[count].to_pylist()) == ROW_COUNT
