"""Tests for inventory metrics against hand-calculated results."""

from shopstrata.plans.inventory import inventory_analytics
from shopstrata.session import create_local_df
from tests.support import assert_rows, silver, parse_utc

ORDERS_CSV = """
    order_id,order_status,order_purchase_timestamp
    o1,delivered,2024-03-03
    o2,,2024-03-04
    o3,Canceled,2024-03-09
    o4,shipped,2024-03-10
    o5,delivered,n/a
    o6,canceled,2024-03-20
"""
ITEMS_CSV = """
    order_id,order_item_id,product_id,seller_id
    o1,1,p1,s1
    o1,2,p1,s1
    o1,3,,s1
    o2,1,p1,s1
    o3,1,p1,s1
    o4,1,p1,s9
    o5,1,p1,s1
    o6,1,p1,s1
"""


def test_computes_stock_levels_turnover_and_stockouts(spark):
    receipts = [
        ("p1", "s1", parse_utc("2024-03-01"), 2.0),
        ("p1", "s1", parse_utc("2024-03-06"), 2.0),
    ]
    receipts += [
        ("p2", "s1", parse_utc("2024-03-09"), 5.0),
        ("p2", "s1", parse_utc("2024-03-09"), None),
        ("p2", "s1", None, 7.0),
    ]
    report_df = inventory_analytics(
        create_local_df(
            spark,
            receipts,
            "product_id string, seller_id string, received_at timestamp, units double",
        ),
        silver(spark, "orders", ORDERS_CSV),
        silver(spark, "order_items", ITEMS_CSV),
        silver(spark, "products", "product_id,product_category_name\np1,toys"),
        silver(spark, "sellers", "seller_id,seller_state\ns1,AA"),
    )
    # Daily stock levels for (p1, s1) from 1 to 10 March are 2, 2, 0, -1, -1, 1, 1, 1, 0, 0.
    expected = [
        ("p1", "s1", "toys", "AA", 4.0, 4, 0.0, 0.7, 4 / 0.7, 5, 2),
        ("p1", "s9", "toys", None, 0.0, 1, -1.0, 0.0, None, 1, 1),
        ("p2", "s1", None, "AA", 5.0, 0, 5.0, 5.0, 0.0, 0, 0),
    ]
    assert_rows(report_df, expected)
