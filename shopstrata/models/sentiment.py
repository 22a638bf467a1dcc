"""Detect negative reviews from their comment text, so reviews without a valid score can be classified too."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.measures import MAX_NEGATIVE_SCORE, review_score
from shopstrata.models.training import positive_probability, train_and_save
from shopstrata.scratch import materialize
from shopstrata.session import create_local_df

MESSAGE = "review_comment_message"

# Words are hashed into this many features, so the model's size does not grow with the vocabulary.
HASHED_FEATURES = 1 << 16


def select_commented_reviews(order_reviews: DataFrame) -> DataFrame:
    """Return reviews that have a comment, with an ``is_negative`` label that is null without a valid score."""
    is_negative = (review_score() <= MAX_NEGATIVE_SCORE).alias("is_negative")
    commented = order_reviews.dropna(subset=["review_id", MESSAGE])
    return commented.select("review_id", MESSAGE, "review_creation_date", is_negative)


def train_sentiment_model(reviews: DataFrame, path: str) -> PipelineModel:
    """Train a case-insensitive bag-of-words logistic regression on untruncated comments and save it to ``path``."""
    labelled = reviews.select(
        MESSAGE, F.col("is_negative").cast("double").alias("label")
    ).dropna()
    # Add one empty comment per class so that training succeeds on empty or single-class input.
    dummy_rows = create_local_df(
        reviews.sparkSession, [("", 0.0), ("", 1.0)], labelled.schema
    )
    examples = labelled.union(dummy_rows.coalesce(1))
    stages = [
        RegexTokenizer(
            inputCol=MESSAGE,
            outputCol="words",
            pattern=r"[\p{L}\p{M}\p{N}]+|\p{So}",
            gaps=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            regParam=0.3 / examples.count(), standardization=False, maxIter=40, tol=1e-4
        ),
    ]
    return train_and_save(Pipeline(stages=stages), examples, path)


def backtest_sentiment(
    order_reviews: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Train on labelled reviews created before ``cutoff`` and score all other reviews that have a comment."""
    reviews = materialize(select_commented_reviews(order_reviews))
    is_train = F.col("is_negative").isNotNull() & (
        F.col("review_creation_date") < cutoff
    ).eqNullSafe(True)
    scored = train_sentiment_model(reviews.filter(is_train), path).transform(
        reviews.filter(~is_train)
    )
    return scored.select(
        "review_id", "is_negative", positive_probability().alias("negative_probability")
    )
