"""Tests for the five gold marts against hand-calculated results."""

from datetime import date

import pytest

from shopstrata import Lakehouse
from shopstrata.jobs.gold import GOLD_TABLES, build_gold
from shopstrata.jobs.silver import build_silver
from shopstrata.session import run_concurrently
from tests.support import assert_rows, bronze

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)

ORDER_TIMESTAMP_COLUMNS = "order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date"

BRONZE_CSVS = {
    "orders": f"""
        order_id,customer_id,order_status,{ORDER_TIMESTAMP_COLUMNS}
        o1,c1,delivered,2024-03-01 23:50:00,2024-03-02 00:10:00,2024-03-05 00:00:00
        o1,c1,delivered,2024-03-01 23:50:00,2024-03-02 00:10:00,2024-03-05 00:00:00
        o2,c1,delivered,2024-03-01 08:00:00,2024-03-05 09:00:00,2024-03-05 00:00:00
        o3,c1,delivered,2024-03-01 09:00:00,,2024-03-05 00:00:00
        o4,c9,delivered,2024-03-02 10:00:00,2024-03-04 10:00:00,2024-03-09 00:00:00
        o5,c2,canceled,2024-03-02 11:00:00,,2024-03-09 00:00:00
    """,
    "order_items": """
        order_id,order_item_id,product_id,seller_id,price,freight_value
        o1,1,p1,s1,10.00,1.00
        o1,2,p1,s1,n/a,2.00
        o2,1,p2,s1,20.00,3.00
        o4,1,p9,s9,40.00,4.00
        o5,1,p1,s1,50.00,5.00
    """,
    "order_payments": """
        order_id,payment_sequential,payment_type,payment_installments,payment_value
        o1,1,card,1,6.00
        o1,2,card,4,7.00
        o5,1,voucher,1,55.00
        o9,1,card,1,99.00
    """,
    "order_reviews": "review_id,order_id,review_score\nr1,o1,5\nr2,o2,2\nr3,o3,\nr4,o4,1\nr5,o5,1",
    "customers": "customer_id,customer_state\nc1,AA\nc2,BB",
    "products": "product_id,product_category_name\np1,toys\np2,",
    "sellers": "seller_id,seller_state\ns1,CC",
}


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")))
    run_concurrently(
        spark,
        lambda name: lake.bronze(name).append(bronze(spark, name, BRONZE_CSVS[name])),
        BRONZE_CSVS,
    )
    build_silver(lake, BRONZE_CSVS)
    for _ in range(2):
        build_gold(lake)

    def read_mart(name: str):
        df = lake.gold(name).read()
        assert df.dtypes[-1] == ("_gold_timestamp", "timestamp")
        return df.drop("_gold_timestamp")

    return read_mart


def test_sales_mart_includes_unpriced_items_and_unmatched_products_and_customers(mart):
    expected = [
        (FIRST, "toys", "AA", 2, 10.0, 3.0),
        (FIRST, "Unknown", "AA", 1, 20.0, 3.0),
        (SECOND, None, None, 1, 40.0, 4.0),
    ]
    assert_rows(mart("mart_sales_performance"), expected)


def test_logistics_mart_uses_calendar_days_for_duration_and_timestamps_for_lateness(
    mart,
):
    assert_rows(mart("mart_logistics_performance"), [(FIRST, "AA", 3, 2.5, 1)])


def test_payment_mart_counts_split_payments_regardless_of_order_status(mart):
    assert_rows(
        mart("mart_payment_behavior"),
        [(FIRST, "card", 2, 13.0, 2.5), (SECOND, "voucher", 1, 55.0, 1.0)],
    )


def test_satisfaction_mart_counts_null_score_reviews_but_not_as_negative(mart):
    assert_rows(
        mart("mart_customer_satisfaction"),
        [(FIRST, "AA", 3, 3.5, 1), (SECOND, "BB", 1, 1.0, 1)],
    )


def test_seller_mart_excludes_items_with_unmatched_sellers(mart):
    assert_rows(mart("mart_seller_performance"), [(FIRST, "s1", "CC", 3, 30.0, 6.0)])


def test_gold_dependency_graph_has_at_most_two_levels():
    assert not any(
        GOLD_TABLES[dependency].gold
        for table_spec in GOLD_TABLES.values()
        for dependency in table_spec.gold
    )
