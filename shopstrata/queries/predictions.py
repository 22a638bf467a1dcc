"""Delivery zone clustering and model backtests, which train on data before a cutoff and evaluate on later data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shopstrata.jobs.gold import write_gold_table
from shopstrata.models import delivery, forecast, sentiment, zones
from shopstrata.plans.details import ORDER_COLUMNS
from shopstrata.queries.snapshot import Snapshot, read_without_metadata

CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def cluster_delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer zip prefixes into twelve compact delivery zones."""
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(customers=["customer_zip_code_prefix"])
    return zones.cluster_delivery_zones(**silver, dim_geography=snapshot.locations())


def forecast_category_sales(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write and return a four-week forecast of items sold per category, starting on the ``cutoff`` date."""
    snapshot = Snapshot(spark, data_dir)
    forecast_df = forecast.forecast_category_sales(
        snapshot.sales_mart(), first_day=cutoff.date()
    )
    return read_without_metadata(
        write_gold_table(snapshot.lakehouse(), "forecast_category_sales", forecast_df)
    )


def predict_delivery_days(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery days for orders purchased at or after ``cutoff``."""
    snapshot = Snapshot(spark, data_dir)
    return delivery.backtest_days(
        _build_delivery_features(snapshot),
        cutoff,
        snapshot.lakehouse().model("delivery_days"),
    )


def predict_late_delivery(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted late delivery risk and actual outcome for orders purchased at or after ``cutoff``."""
    snapshot = Snapshot(spark, data_dir)
    return delivery.backtest_delays(
        _build_delivery_features(snapshot),
        cutoff,
        snapshot.lakehouse().model("late_delivery"),
    )


def predict_negative_reviews(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each review with a comment is negative.

    Only reviews that have no score or were created at or after ``cutoff`` are included.
    """
    snapshot = Snapshot(spark, data_dir)
    silver = snapshot.cleaned(
        order_reviews=["review_score", sentiment.MESSAGE, "review_creation_date"]
    )
    return sentiment.backtest_sentiment(
        silver["order_reviews"], cutoff, snapshot.lakehouse().model("negative_reviews")
    )


def _build_delivery_features(snapshot: Snapshot) -> DataFrame:
    silver = snapshot.cleaned(
        orders=ORDER_COLUMNS,
        order_items=["seller_id"],
        customers=["customer_zip_code_prefix", "customer_state"],
        sellers=["seller_zip_code_prefix", "seller_state"],
    )
    completed_df = delivery.filter_completed_deliveries(silver.pop("orders"))
    return delivery.build_order_features(
        completed_df, **silver, dim_geography=snapshot.locations()
    )
