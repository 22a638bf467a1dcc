"""Inventory per product and seller, derived from stock receipts and sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import sale_date
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.plans.details import attach_product
from shopstrata.scratch import materialize

LISTING_KEYS = ["product_id", "seller_id"]

# Orders in these statuses do not reduce stock.
UNSOLD_STATUSES = ("canceled", "unavailable")


def compute_stock_levels(
    stock_receipts: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute the closing ``level`` and its duration in ``days`` per product, seller and day with a stock movement.

    ``stock_receipts`` has ``product_id``, ``seller_id``, ``received_at`` and ``units``. Sold items are deducted
    on their purchase date. A negative level is a backorder. The final level lasts through the latest movement of
    any product. Movements are pre-aggregated by day, so even a best seller's window partition is bounded by the
    number of days.
    """
    receipts = stock_receipts.selectExpr(
        *LISTING_KEYS, "date(received_at) AS day", "units AS received"
    )
    sold_orders = orders.filter(
        ~F.col("order_status").isin(*UNSOLD_STATUSES).eqNullSafe(True)
    )
    order_dates = sold_orders.select("order_id", sale_date().alias("day"))
    sales = lookup_join(
        order_items.select("order_id", *LISTING_KEYS), order_dates, "order_id"
    ).selectExpr(*LISTING_KEYS, "day", "1 AS sold")
    movements = union_all([receipts.dropna(subset="received"), sales]).dropna(
        subset=[*LISTING_KEYS, "day"]
    )
    agg_exprs = F.zeroifnull(F.sum("received")).alias("received"), F.count(
        "sold"
    ).alias("sold")
    daily_movements = materialize(
        movements.groupBy(*LISTING_KEYS, "day").agg(*agg_exprs)
    )
    listing_window = Window.partitionBy(LISTING_KEYS).orderBy("day")
    levels = daily_movements.withColumns(
        {
            "level": F.sum(F.col("received") - F.col("sold")).over(listing_window),
            "until": F.lead("day").over(listing_window),
        }
    )
    end_date = daily_movements.agg(F.date_add(F.max("day"), 1)).scalar()
    return levels.withColumn(
        "days", F.datediff(F.coalesce("until", end_date), "day")
    ).drop("until")


def inventory_analytics(
    stock_receipts: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Compute stock level, turnover and stock-outs for each product and seller since its first stock movement.

    ``units_on_hand`` is negative for a backorder, which ``avg_stock`` treats as zero stock. ``turnover`` is units
    sold divided by ``avg_stock``. A stock-out is a run of consecutive days that end without stock.
    """
    is_out_of_stock = F.col("level") <= 0
    on_hand = F.greatest("level", F.lit(0))
    was_out_of_stock = F.lag(is_out_of_stock, default=False).over(
        Window.partitionBy(LISTING_KEYS).orderBy("day")
    )
    mean_on_hand = F.sum(on_hand * F.col("days")) / F.sum("days")
    listings = (
        compute_stock_levels(stock_receipts, orders, order_items)
        .withColumn("runs_out", is_out_of_stock & ~was_out_of_stock)
        .groupBy(LISTING_KEYS)
        .agg(
            F.sum("received").alias("units_received"),
            F.sum("sold").alias("units_sold"),
            (F.sum("received") - F.sum("sold")).alias("units_on_hand"),
            mean_on_hand.alias("avg_stock"),
            F.try_divide(F.sum("sold"), mean_on_hand).alias("turnover"),
            F.sum(F.when(is_out_of_stock, F.col("days")).otherwise(0)).alias(
                "stockout_days"
            ),
            F.count_if("runs_out").alias("stockouts"),
        )
    )
    listings_with_state = lookup_join(
        listings, sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    measures = listings.drop(*LISTING_KEYS).columns
    return attach_product(listings_with_state, products).select(
        *LISTING_KEYS, "product_category_name", "seller_state", *measures
    )
