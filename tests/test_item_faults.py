"""Tests for the referential integrity of order items against orders, products and sellers."""

from shopstrata.plans.cleaning import RULES, apply_defaults_and_casts
from shopstrata.plans.quality import flag_invalid_items
from tests.support import bronze
from tests.volumes import ROW_COUNT, generate_bronze_rows, shuffling_at_most


def test_items_with_valid_foreign_keys_are_not_shuffled(spark):
    missing_keys_df = bronze(
        spark, "order_items", "order_item_id,price,freight_value\n1,1,1"
    )
    items_df = apply_defaults_and_casts(
        generate_bronze_rows(spark, "order_items").union(missing_keys_df),
        RULES["order_items"],
    )
    parent_dfs = [
        generate_bronze_rows(spark, name, ROW_COUNT - num_missing)
        for num_missing, name in enumerate(("orders", "products", "sellers"), 1)
    ]
    with shuffling_at_most(spark, 200):
        flagged_df = flag_invalid_items(items_df, *parent_dfs)
        reasons = flagged_df.toArrow()["reasons"].to_pylist()
    assert len(reasons) == ROW_COUNT + 1
    assert sorted(filter(None, reasons)) == [
        "missing_key,unknown_order,unknown_product,unknown_seller",
        "unknown_order,unknown_product,unknown_seller",
        "unknown_product,unknown_seller",
        "unknown_seller",
    ]
