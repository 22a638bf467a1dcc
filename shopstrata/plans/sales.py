"""Sales reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import round_to_cents, month_start
from shopstrata.operators.cooccurrence import find_frequent_pairs
from shopstrata.operators.dedup import top_n_per_key
from shopstrata.operators.joins import join_null_safe
from shopstrata.plans.details import filter_delivered, build_order_lines
from shopstrata.scratch import materialize

CATEGORY = "product_category_name"


def sales_monthly_rollup(mart_sales_performance: DataFrame) -> DataFrame:
    """Roll up monthly sales by category and state, with subtotals and a grand total.

    ``rollup_level`` is the number of rolled-up dimensions, which distinguishes a subtotal from a null in the data.
    """
    dimensions = ["sale_month", CATEGORY, "customer_state"]
    measures = ["total_items_sold", "total_revenue", "total_freight"]
    grouped = mart_sales_performance.withColumn(
        "sale_month", month_start("sale_date")
    ).rollup(*dimensions)
    totals = grouped.agg(
        F.bit_count(F.grouping_id()).alias("rollup_level"),
        *[F.sum(name).alias(name) for name in measures]
    )
    return totals.select("rollup_level", *dimensions, *measures)


def category_sales_trend(mart_sales_performance: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per category, with rolling 7-day, rolling 28-day and cumulative revenue."""
    daily_sales = materialize(
        mart_sales_performance.filter(F.col("sale_date").isNotNull())
        .groupBy(CATEGORY, "sale_date")
        .agg(
            F.sum("total_items_sold").alias("items"),
            F.sum("total_revenue").alias("amount"),
        )
    )
    date_spine = daily_sales.agg(
        F.sequence(F.min("sale_date"), F.max("sale_date"))
    ).scalar()
    category_dates = (
        daily_sales.select(CATEGORY).distinct().withColumn("calendar", date_spine)
    )
    time_series = join_null_safe(
        category_dates.select(CATEGORY, F.explode("calendar").alias("sale_date")),
        daily_sales,
        [CATEGORY, "sale_date"],
        "left",
    )

    def sum_revenue_from(frame_start: int):
        window_spec = (
            Window.partitionBy(CATEGORY)
            .orderBy("sale_date")
            .rowsBetween(frame_start, Window.currentRow)
        )
        return round_to_cents(F.sum("amount").over(window_spec))

    return time_series.select(
        CATEGORY,
        "sale_date",
        F.coalesce("items", F.lit(0)).alias("items_sold"),
        round_to_cents(F.col("amount")).alias("revenue"),
        sum_revenue_from(-6).alias("revenue_7_days"),
        sum_revenue_from(-27).alias("revenue_28_days"),
        sum_revenue_from(Window.unboundedPreceding).alias("revenue_to_date"),
    )


def top_products_per_category(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products per category by delivered revenue, breaking ties by lowest product id."""
    product_sales = (
        build_order_lines(filter_delivered(orders), order_items)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            round_to_cents(F.sum("price")).alias("revenue"),
        )
        .join(products.select("product_id", CATEGORY), "product_id")
    )
    top_products = top_n_per_key(
        product_sales,
        [CATEGORY],
        [F.desc("revenue"), F.asc("product_id")],
        count,
        "revenue_rank",
    )
    return top_products.select(
        CATEGORY, "revenue_rank", "product_id", "item_count", "revenue"
    )


def products_bought_together(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two delivered orders, with their lift."""
    lines = build_order_lines(filter_delivered(orders), order_items).filter(
        F.col("product_id").isNotNull()
    )
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    basket_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    lift = (
        F.col("together")
        * basket_count
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    pairs = find_frequent_pairs(basket_items).withColumn("lift", lift)
    return pairs.toDF(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift"
    )
