"""Model training on labelled data, and batch scoring of open orders and unrated reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.jobs.gold import write_gold_table
from shopstrata.models import delivery, sentiment
from shopstrata.models.training import load_model, positive_probability
from shopstrata.scratch import materialize
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table


def train_models(lake: Lakehouse) -> None:
    """Train the delivery and review sentiment models on silver and ``dim_geography``, and save new versions."""
    features = _build_order_features(
        lake, delivery.filter_completed_deliveries(lake.silver("orders").read())
    )
    delivery.train_delay_model(materialize(features), lake.model("late_delivery"))
    reviews = sentiment.select_commented_reviews(lake.silver("order_reviews").read())
    sentiment.train_sentiment_model(reviews, lake.model("negative_reviews"))


def score_open_orders(lake: Lakehouse) -> Table:
    """Overwrite the gold table ``open_order_outlook`` with each open order's predicted delivery days and delay risk."""
    features = _build_order_features(
        lake, delivery.filter_open_orders(lake.silver("orders").read())
    )
    scored_df = delivery.DeliveryModel.load(
        lake.spark, lake.model("late_delivery")
    ).transform(features)
    predictions = scored_df.select("order_id", "predicted_days", "delay_probability")
    return write_gold_table(lake, "open_order_outlook", predictions)


def score_unrated_reviews(lake: Lakehouse) -> Table:
    """Overwrite the gold table ``unrated_review_outlook`` with predictions for commented reviews with no valid score."""
    reviews = sentiment.select_commented_reviews(
        lake.silver("order_reviews").read()
    ).filter(F.isnull("is_negative"))
    scored_df = load_model(lake.spark, lake.model("negative_reviews")).transform(
        reviews
    )
    predictions = scored_df.select(
        "review_id", positive_probability().alias("negative_probability")
    )
    return write_gold_table(lake, "unrated_review_outlook", predictions)


def _build_order_features(lake: Lakehouse, orders: DataFrame) -> DataFrame:
    related_dfs = [
        lake.silver(name).read() for name in ("order_items", "customers", "sellers")
    ]
    return delivery.build_order_features(
        orders, *related_dfs, lake.gold("dim_geography").read()
    )
