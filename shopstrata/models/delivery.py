"""Predict delivery time and late-delivery risk at purchase time.

A linear regression estimates delivery days from a few numeric features. Per-state and per-seller effects are then
aggregated from the residuals, saved with the model and joined back for scoring. Late deliveries are too rare to fit
all these parameters, so the delay classifier reuses the estimate and only maps the margin to the promised date to risk.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.geo import great_circle_km
from shopstrata.functions.measures import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivery_days,
)
from shopstrata.models.training import get_current_version_path, new_version
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.plans.details import filter_delivered
from shopstrata.plans.logistics import geocode_parties
from shopstrata.scratch import materialize
from shopstrata.session import create_local_df
from shopstrata.sources import files

OPEN_STATUSES = ("created", "processing", "shipped")

NUMERIC_FEATURES = [
    "distance_100km",
    "no_distance",
    "several_sellers",
    "no_items",
    "promised_days",
    "no_promise",
]

# The categorical features in the ``tags`` array, in order.
TAG_KINDS = ("state", "seller")

_MARGIN_EXPRESSIONS = {
    "margin": "promised_days - predicted_days",
    "relative_margin": "ln(greatest(promised_days, 1) / greatest(predicted_days, 1))",
}


@dataclass(frozen=True)
class DeliveryModel:
    """Coefficients of the days and delay models (intercept last), and the ``effect`` of each ``tag``."""

    days: Sequence[float]
    delay: Sequence[float] | None
    effects: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DeliveryModel":
        path = get_current_version_path(spark, folder)
        effects = spark.read.schema("tag string, effect double").parquet(
            f"{path}/effects"
        )
        return cls(
            **files.read_json(spark, f"{path}/coefficients.json"), effects=effects
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to :func:`build_order_features` output, plus ``delay_probability`` if trained."""
        scored = features.withColumn(
            "predicted_days", _linear_predictor(self.days, NUMERIC_FEATURES)
        )
        for tag_index in range(len(TAG_KINDS)):
            joined = lookup_join(
                scored.withColumn("tag", F.col("tags")[tag_index]),
                self.effects,
                "tag",
                "left",
            )
            adjusted_days = F.col("predicted_days") + F.zeroifnull("effect")
            scored = joined.withColumn("predicted_days", adjusted_days).drop(
                "tag", "effect"
            )
        if self.delay is None:
            return scored
        return scored.withColumn(
            "delay_probability",
            1
            / (
                1
                + F.exp(
                    -_linear_predictor(self.delay, list(_MARGIN_EXPRESSIONS.values()))
                )
            ),
        )


def build_order_features(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Build one row per order with the features known at purchase time, and its labels where available.

    The features are ``NUMERIC_FEATURES`` and ``tags``. They are never null, even if items or the customer are missing.
    """
    geocoded_orders = lookup_join(
        orders.select(
            "order_id", "customer_id", PURCHASED_AT, ESTIMATED_DELIVERY_AT, DELIVERED_AT
        ),
        geocode_parties(customers, "customer", dim_geography),
        "customer_id",
        "left",
    )
    line_items = order_items.select("order_id", "seller_id")
    line_items = lookup_join(
        line_items,
        geocode_parties(sellers, "seller", dim_geography),
        "seller_id",
        "left",
    )
    line_items = lookup_join(
        line_items, geocoded_orders.select("order_id", "customer_position"), "order_id"
    )
    distance = great_circle_km(F.col("seller_position"), F.col("customer_position"))
    order_summaries = line_items.groupBy("order_id").agg(
        F.max(F.struct(distance.alias("km"), "seller_id")).alias("farthest"),
        (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"),
    )
    feature_exprs = {
        "distance_100km": F.col("farthest.km") / 100,
        "no_distance": F.isnull("farthest.km"),
        "several_sellers": F.col("several_sellers"),
        "no_items": F.isnull("farthest"),
        "promised_days": delivery_days(ESTIMATED_DELIVERY_AT),
        "no_promise": F.isnull(ESTIMATED_DELIVERY_AT),
    }
    tags = F.array(
        F.concat_ws("=", F.lit("state"), F.upper(F.trim("customer_state"))),
        F.concat_ws("=", F.lit("seller"), "farthest.seller_id"),
    )
    return geocoded_orders.join(order_summaries, "order_id", "left").select(
        "order_id",
        PURCHASED_AT,
        *[
            F.zeroifnull(feature_exprs[name].cast("double")).alias(name)
            for name in NUMERIC_FEATURES
        ],
        tags.alias("tags"),
        delivery_days().alias("actual_days"),
        (F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)).alias("is_delayed"),
    )


def filter_completed_deliveries(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a known delivery time."""
    return filter_delivered(orders).dropna(
        subset=["order_id", PURCHASED_AT, DELIVERED_AT]
    )


def filter_open_orders(orders: DataFrame) -> DataFrame:
    """Return orders that are still awaiting delivery."""
    return orders.filter(F.col("order_status").isin(*OPEN_STATUSES)).dropna(
        subset=["order_id", PURCHASED_AT]
    )


def train_days_model(features: DataFrame, path: str) -> DeliveryModel:
    """Train a model of delivery days, save it to ``path`` and return the reloaded model."""
    return _train(features, path, with_delays=False)


def train_delay_model(features: DataFrame, path: str) -> DeliveryModel:
    """Train a model of delivery days and delay risk, save it to ``path`` and return the reloaded model."""
    return _train(features, path, with_delays=True)


def backtest_days(features: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict the rest, with the training median as a baseline."""
    train_df, test_df = _split_at_cutoff(features, cutoff)
    # Durations are whole days, which bounds the number of distinct values the exact median holds in memory.
    baseline = train_df.agg(F.median("actual_days")).scalar()
    predictions = train_days_model(train_df, path).transform(test_df)
    return predictions.select(
        "order_id", "actual_days", baseline.alias("baseline_days"), "predicted_days"
    )


def backtest_delays(features: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and score the rest, skipping those without a delay label."""
    train_df, test_df = _split_at_cutoff(features.dropna(subset=["is_delayed"]), cutoff)
    scored = train_delay_model(train_df, path).transform(test_df)
    return scored.select("order_id", "is_delayed", "delay_probability")


def _split_at_cutoff(
    features: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(features)
    is_train = F.col(PURCHASED_AT) < cutoff
    return materialized.filter(is_train), materialized.filter(~is_train)


def _train(features: DataFrame, folder: str, with_delays: bool) -> DeliveryModel:
    spark = features.sparkSession
    examples = features.withColumn("weight", _sample_weight(features))
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-4)
    days_coefs = _fit(
        regression,
        examples.withColumn("label", F.col("actual_days")),
        NUMERIC_FEATURES,
        (7.0, 14.0),
    )
    examples = examples.withColumn(
        "predicted_days", _linear_predictor(days_coefs, NUMERIC_FEATURES)
    )
    effects = []
    delay_coefs = None
    for tag_index in range(len(TAG_KINDS)):
        examples, tag_effects = _fit_tag_effects(
            examples.withColumn("tag", F.col("tags")[tag_index])
        )
        effects.append(tag_effects)
    if with_delays:
        margins = [
            f"{expression} AS {name}"
            for name, expression in _MARGIN_EXPRESSIONS.items()
        ]
        delay_examples = examples.dropna(subset="is_delayed").selectExpr(
            *margins, "is_delayed AS label", "weight"
        )
        classifier = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
        delay_coefs = _fit(
            classifier,
            materialize(delay_examples),
            list(_MARGIN_EXPRESSIONS),
            (0.0, 1.0),
        )
    with new_version(spark, folder) as path:
        union_all(effects).write.parquet(f"{path}/effects")
        files.write_json(
            spark,
            f"{path}/coefficients.json",
            {"days": days_coefs, "delay": delay_coefs},
        )
    return DeliveryModel.load(spark, folder)


def _sample_weight(features: DataFrame) -> Column:
    """Downweight outliers such as a wrong year: weight 1 within three times the p5-p95 range, then a steep decay."""
    durations = [
        F.col("actual_days"),
        F.when(F.col("no_promise") == 0, F.col("promised_days")),
    ]
    weight = F.lit(1.0)
    stats = features.agg(
        *[F.percentile(duration, [0.05, 0.5, 0.95]) for duration in durations]
    ).first()
    for duration, percentiles in zip(durations, stats, strict=True):
        if percentiles:
            p5, median, p95 = percentiles
            weight /= F.pow(
                F.greatest(F.abs(duration - median) / (3 * (p95 - p5 + 1)), F.lit(1)), 4
            )
    return weight


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    input_cols: list[str],
    dummy_labels: tuple[float, float],
) -> list[float]:
    """Return fitted coefficients and intercept. Near-zero-weight dummy rows allow empty or single-class input."""
    labelled = examples.select(
        [F.col(name).cast("double") for name in (*input_cols, "label", "weight")]
    )
    dummy_rows = [(*[0.0] * len(input_cols), label, 1e-6) for label in dummy_labels]
    padded = labelled.union(
        create_local_df(examples.sparkSession, dummy_rows, labelled.schema).coalesce(1)
    )
    model = estimator.fit(
        VectorAssembler(inputCols=input_cols, outputCol="features").transform(padded)
    )
    return [*model.coefficients.toArray().tolist(), model.intercept]


def _linear_predictor(coefficients: Sequence[float], terms: Sequence[str]) -> Column:
    return sum(
        coef * F.expr(term)
        for coef, term in zip(coefficients, [*terms, "1"], strict=True)
    )


def _fit_tag_effects(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate each ``tag``'s mean residual, with more shrinkage for rare tags and low between-tag variance.

    Returns the examples, adjusted by leave-one-out effects to mimic scoring unseen orders, and the effects table.
    """
    residual = F.col("actual_days") - F.col("predicted_days")
    mean, mean_square = (
        F.sum(F.col("weight") * value) / F.sum("weight")
        for value in (residual, residual * residual)
    )
    aggregates = F.count("*"), F.sum("weight"), mean, mean_square - mean * mean
    tag_stats = materialize(
        examples.groupBy("tag")
        .agg(*aggregates)
        .toDF("tag", "n", "total_weight", "mean", "variance")
    )
    within_variance, variance_of_means, tags_per_order = tag_stats.selectExpr(
        "try_divide(sum(total_weight * variance), sum(total_weight * (1 - 1 / n)))",
        "sum(total_weight * mean * mean) / sum(total_weight)",
        "sum(total_weight / n) / sum(total_weight)",
    ).first()
    # Pseudo-count of zero-effect orders: the ratio of within-tag to between-tag variance.
    shrinkage = (
        1e9
        if within_variance is None
        else max(within_variance, 1e-3)
        / max(variance_of_means - within_variance * tags_per_order, 1e-9)
    )

    n = F.col("n")
    loo_weight = F.col("total_weight") - F.col("weight")
    loo_mean = F.try_divide(
        F.col("mean") * F.col("total_weight") - F.col("weight") * residual, loo_weight
    )
    adjusted_days = F.col("predicted_days") + F.zeroifnull(loo_mean) * (n - 1) / (
        n - 1 + shrinkage
    )
    examples = (
        lookup_join(examples, tag_stats, "tag")
        .withColumn("predicted_days", adjusted_days)
        .select(examples.columns)
    )
    # A single downweighted outlier should not shift its tag's effect, but several consistent ones should.
    effective_count = F.greatest("total_weight", n - 1)
    return examples, tag_stats.select(
        "tag",
        (F.col("mean") * effective_count / (effective_count + shrinkage)).alias(
            "effect"
        ),
    )
