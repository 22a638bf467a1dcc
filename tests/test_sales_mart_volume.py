"""Tests for the shuffle volume of the incremental sales mart."""

from pyspark.sql import functions as F

from shopstrata.jobs.sales_mart import refresh_sales_mart
from shopstrata.plans.marts import SALES_INPUTS
from tests.support import assert_rows
from tests.volumes import ROW_COUNT, generate_bronze_rows, shuffling_at_most


def test_initial_and_incremental_refreshes_stay_within_shuffle_limits(spark, lake):
    for name in SALES_INPUTS:
        lake.bronze(name).append(generate_bronze_rows(spark, name))
    with shuffling_at_most(spark, 300):
        refresh_sales_mart(lake)
    for name in SALES_INPUTS:
        lake.bronze(name).append(
            generate_bronze_rows(spark, name, 5, "2024-04-02").replace("1", "2")
        )
    with shuffling_at_most(spark, 150):
        mart_df = refresh_sales_mart(lake).read()
    totals_df = mart_df.groupBy("customer_state", "product_category_name").agg(
        F.sum("total_items_sold")
    )
    assert_rows(totals_df, [("1", "1", ROW_COUNT - 5), ("2", "2", 10)])
