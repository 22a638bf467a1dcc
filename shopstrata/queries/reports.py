"""Reports on sales, sellers, buyers, reviews and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.measures import PURCHASED_AT
from shopstrata.jobs.gold import write_gold_table
from shopstrata.plans import buyers, inventory, logistics, reviews, sales, sellers
from shopstrata.plans.cleaning import STOCK_RECEIPTS, clean_table
from shopstrata.plans.details import ORDER_COLUMNS
from shopstrata.queries.snapshot import Snapshot

_PURCHASE_COLUMNS = ("customer_id", "order_status", PURCHASED_AT)
_SCORE_COLUMNS = ("order_id", "review_score")


def sales_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales by category and state, with subtotals and a grand total."""
    return sales.sales_monthly_rollup(Snapshot(spark, data_dir).sales_mart())


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue and rolling totals per category."""
    return sales.category_sales_trend(Snapshot(spark, data_dir).sales_mart())


def inventory_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock levels, turnover and stock-outs per product and seller from stock receipts and sales."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        orders=["order_status", PURCHASED_AT],
        order_items=inventory.LISTING_KEYS,
        products=[sales.CATEGORY],
        sellers=["seller_state"],
    )
    return inventory.inventory_analytics(
        clean_table(snapshot.raw("stock_receipts"), STOCK_RECEIPTS), **silver
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category by revenue from delivered orders."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=["order_status"],
        order_items=["product_id", "price"],
        products=[sales.CATEGORY],
    )
    return sales.top_products_per_category(**silver)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=["order_status"], order_items=["product_id"]
    )
    return sales.products_bought_together(**silver)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ranked row per seller with sales, lateness and review scores."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=ORDER_COLUMNS,
        order_items=["seller_id", "price"],
        sellers=["seller_state"],
        order_reviews=_SCORE_COLUMNS,
    )
    return sellers.seller_scorecard(**silver)


def seller_revenue_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by seller state as of the time of sale."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        orders=_PURCHASE_COLUMNS, order_items=["seller_id", "price"]
    )
    return sellers.seller_revenue_as_of_sale(
        **silver, raw_sellers=snapshot.raw("sellers")
    )


def reviews_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by delay relative to the estimated delivery date."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=ORDER_COLUMNS, order_reviews=_SCORE_COLUMNS
    )
    return reviews.reviews_by_lateness(**silver)


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers in each monthly cohort who order again in later months."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=_PURCHASE_COLUMNS, customers=[buyers.BUYER_KEY]
    )
    return buyers.buyer_cohort_retention(**silver)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM) and segment: new, loyal, at risk or lapsed."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=_PURCHASE_COLUMNS,
        order_payments=["payment_value"],
        customers=[buyers.BUYER_KEY],
    )
    return buyers.buyer_segments(**silver)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and use them to estimate distinct buyers over longer periods."""
    snapshot = Snapshot(spark, data_dir)
    sketches = buyers.daily_buyer_sketches(
        **snapshot.cleaned(orders=_PURCHASE_COLUMNS, customers=[buyers.BUYER_KEY])
    )
    return buyers.approx_distinct_buyers(
        write_gold_table(snapshot.lakehouse(), "daily_buyer_sketches", sketches).read()
    )


def resolve_buyer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer by following account merges transitively."""
    return buyers.resolve_buyer_identities(Snapshot(spark, data_dir).raw("customers"))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight cost and delivery time by distance between seller and customer."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        orders=ORDER_COLUMNS,
        order_items=["seller_id", "freight_value"],
        customers=["customer_zip_code_prefix", "customer_state"],
        sellers=["seller_zip_code_prefix", "seller_state"],
    )
    return logistics.freight_by_distance(**silver, dim_geography=snapshot.locations())


def delivery_stage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery time into approval, seller and carrier stages to show where delays occur."""
    order_columns = [*ORDER_COLUMNS, "order_approved_at"]
    silver = Snapshot(spark, data_dir).cleaned(
        orders=order_columns, customers=[logistics.STATE]
    )
    return logistics.delivery_stage_hours(**silver)


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery backlog at the end of each day."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=ORDER_COLUMNS, customers=[logistics.STATE]
    )
    return logistics.open_orders_daily(**silver)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery time per customer state."""
    silver = Snapshot(spark, data_dir).cleaned(
        orders=ORDER_COLUMNS, customers=[logistics.STATE]
    )
    return logistics.approx_delivery_percentiles(**silver)
