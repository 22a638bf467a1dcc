"""Review reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.conversions import as_timestamp
from shopstrata.functions.measures import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    delivery_days,
    negative_flag,
    review_score,
)
from shopstrata.plans.details import filter_delivered

WINDOW_DAYS = 7


def aggregate_reviews_by_order(order_reviews: DataFrame) -> DataFrame:
    """Aggregate each order's reviews into additive counts and sums."""
    return order_reviews.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        F.count(review_score()).alias("scores"),
        F.sum(review_score()).alias("score_sum"),
        F.count_if(negative_flag(review_score())).alias("negatives"),
    )


def mean_score() -> Column:
    """Compute the overall mean score from the partial aggregates of :func:`aggregate_reviews_by_order`."""
    return F.try_divide(F.sum("score_sum"), F.sum("scores"))


def reviews_by_lateness(orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date (negative for early deliveries)."""
    delays = filter_delivered(orders).select(
        "order_id",
        delivery_days(DELIVERED_AT, ESTIMATED_DELIVERY_AT).alias("days_late"),
    )
    return (
        delays.join(aggregate_reviews_by_order(order_reviews), "order_id")
        .groupBy("days_late")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("reviews").alias("review_count"),
            mean_score().alias("avg_review_score"),
            F.sum("negatives").alias("negative_reviews"),
        )
    )


def select_review_answers(raw_order_reviews: DataFrame) -> DataFrame:
    """Select the review id, answer time and score from bronze, dropping rows where any is null.

    An edited review counts as another answer.
    """
    answered_at = as_timestamp(F.col("review_answer_timestamp")).alias("answered_at")
    return raw_order_reviews.select(
        "review_id", answered_at, review_score().alias("score")
    ).dropna()


def aggregate_answers_by_day(answers: DataFrame) -> DataFrame:
    """Aggregate deduplicated answers into daily counts and sums that are additive across batches."""
    return answers.groupBy(F.date_trunc("day", "answered_at").alias("day")).agg(
        F.count("*").alias("scores"),
        F.sum("score").alias("score_sum"),
        F.count_if(negative_flag(F.col("score"))).alias("negatives"),
    )


def aggregate_sliding_windows(daily_totals: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`aggregate_answers_by_day` over seven-day windows starting at each midnight."""
    window_totals = daily_totals.groupBy(
        F.window("day", f"{WINDOW_DAYS} days", "1 day")
    ).agg(
        F.sum("scores").alias("answer_count"),
        F.sum("negatives").alias("negative_answers"),
        (F.sum("negatives") / F.sum("scores")).alias("negative_share"),
        mean_score().alias("avg_review_score"),
    )
    return window_totals.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
