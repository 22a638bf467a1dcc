"""Tests that a silver rebuild matches ``clean_table`` while shuffling few rows."""

from shopstrata.columns import SILVER_AT
from shopstrata.jobs.silver import build_silver
from shopstrata.operators import sieve
from shopstrata.plans.cleaning import RULES, clean_table, clean_stored_table
from tests.support import assert_rows, bronze
from tests.volumes import generate_bronze_rows, shuffling_at_most

TIED_ITEMS_CSV = (
    "order_id,order_item_id,price\n,1,5\n,1,4\n1,,3\n,,2\n,,2\no1,1,\no1,1,9"
)


def build_items_with_duplicates(spark):
    corrections_df = generate_bronze_rows(spark, "order_items", 200, "2024-04-02")
    return (
        generate_bronze_rows(spark, "order_items")
        .union(corrections_df)
        .union(bronze(spark, "order_items", TIED_ITEMS_CSV))
    )


def test_only_rows_with_duplicate_keys_are_shuffled(spark, lake):
    lake.bronze("order_items").append(build_items_with_duplicates(spark))
    with shuffling_at_most(spark, 20):
        build_silver(lake, ["order_items"])
    expected_df = clean_table(lake.bronze("order_items").read(), RULES["order_items"])
    assert_rows(lake.silver("order_items").read().drop(SILVER_AT), expected_df)


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    raw_df = build_items_with_duplicates(spark)
    rule = RULES["order_items"]
    assert_rows(clean_stored_table(raw_df, rule), clean_table(raw_df, rule))
