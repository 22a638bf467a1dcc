"""Tests for the models, evaluated on holdout data from after the training period."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstrata.functions.measures import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from shopstrata.models import delivery, sentiment
from shopstrata.models.forecast import forecast_category_sales
from shopstrata.models.training import load_model, positive_probability
from shopstrata.models.zones import cluster_delivery_zones
from shopstrata.plans.cleaning import RULES, clean_table
from shopstrata.queries import predictions, sql
from shopstrata.queries.snapshot import Snapshot
from shopstrata.scratch import materialize
from shopstrata.session import create_local_df
from tests.snapshots import write_edge_case_snapshot
from tests.support import assert_rows, connect_duckdb, collect_sorted_rows, silver

# Maps each query to the reference SQL statement for its model-independent rows and columns.
DETERMINISTIC_QUERIES = {
    "cluster_delivery_zones": "located_demand",
    "forecast_category_sales": "held_out_sales",
    "predict_delivery_days": "held_out_delivery_days",
    "predict_late_delivery": "held_out_delays",
    "predict_negative_reviews": "held_out_reviews",
}


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("name", DETERMINISTIC_QUERIES)
def test_deterministic_columns_match_reference_sql_on_edge_cases(spark, tmp_path, name):
    snapshot_dir = write_edge_case_snapshot(tmp_path, seed=6)
    expected = (
        connect_duckdb(snapshot_dir)
        .sql(sql.load_statement(DETERMINISTIC_QUERIES[name]))
        .to_arrow_table()
    )
    assert expected.num_rows
    assert_rows(
        getattr(predictions, name)(spark, str(snapshot_dir)).select(
            expected.column_names
        ),
        collect_sorted_rows(expected),
    )


def test_delay_model_learns_synthetic_signal_despite_dirty_data(spark, tmp_path):
    """Deliveries to the far customer take ten days longer. Some orders have missing data, and one has a mistyped year."""
    order_lines = [
        "order_id,customer_id,order_status,"
        + ",".join([PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT])
    ]
    for i in range(360):
        purchase_date = date(2024, 1, 1) + timedelta(i)
        customer_id = ("near", "far", "unknown")[i % 3]
        delivery_date = (
            purchase_date + timedelta(3 + i % 2 + 10 * (customer_id == "far"))
            if i != 3
            else "2204-01-04"
        )
        estimated_date = purchase_date + timedelta(9) if i % 7 else ""
        order_lines.append(
            f"o{i},{customer_id},delivered,{purchase_date},{delivery_date},{estimated_date}"
        )
    items_csv = "".join(f"\no{i},1,s1" for i in range(360) if i % 5)
    features_df = delivery.build_order_features(
        silver(spark, "orders", "\n".join(order_lines)),
        silver(spark, "order_items", "order_id,order_item_id,seller_id" + items_csv),
        silver(
            spark,
            "customers",
            "customer_id,customer_zip_code_prefix,customer_state\nnear,1,AA\nfar,2,BB",
        ),
        silver(spark, "sellers", "seller_id,seller_zip_code_prefix\ns1,1"),
        spark.sql(
            "SELECT string(id) AS zip_code_prefix, id * 9d AS latitude, 1d AS longitude FROM range(1, 3)"
        ),
    )
    train_df, test_df = (
        materialize(features_df).where(f"{PURCHASED_AT} {op} '2024-10-01'")
        for op in ("<", ">=")
    )
    scored_df = delivery.train_delay_model(train_df, str(tmp_path)).transform(test_df)
    orders_pdf = scored_df.select(
        "actual_days", "predicted_days", "is_delayed", "delay_probability"
    ).toPandas()
    assert (
        len(orders_pdf) == 86
        and (orders_pdf.predicted_days - orders_pdf.actual_days).abs().mean() < 1.5
    )
    labeled_pdf = orders_pdf.dropna()
    assert (
        compute_roc_auc(
            labeled_pdf.is_delayed.astype(bool), labeled_pdf.delay_probability
        )
        == 1
    )


def test_delivery_model_learns_long_durations_and_high_cardinality_seller_effects(
    spark, tmp_path
):
    features_df = spark.range(20_000).selectExpr(
        "string(id) AS order_id",
        f"timestamp(IF(id < 15000, '2024-06-01', '2024-11-01')) AS {PURCHASED_AT}",
        *[
            f"{120 * (name == 'promised_days')}d AS {name}"
            for name in delivery.NUMERIC_FEATURES
        ],
        "array('state', concat('seller=', id % 5000)) AS tags",
        "100 + pmod(hash(id % 5000), 18) + pmod(hash(id, 1), 2) AS actual_days",
        "false AS is_delayed",
    )
    orders_pdf = delivery.backtest_days(
        features_df, predictions.CUTOFF, str(tmp_path)
    ).toPandas()
    mae = (
        orders_pdf[["predicted_days", "baseline_days"]]
        .sub(orders_pdf.actual_days, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_days <= 0.2 * mae.baseline_days


def test_delivery_model_beats_median_baseline(spark, sample):
    orders_pdf = predictions.predict_delivery_days(spark, sample).toPandas()
    mae = (
        orders_pdf[["predicted_days", "baseline_days"]]
        .sub(orders_pdf.actual_days, axis=0)
        .abs()
        .mean()
    )
    assert orders_pdf.order_id.is_unique and len(orders_pdf) > 500
    assert mae.predicted_days <= 0.92 * mae.baseline_days


def test_delay_model_meets_auc_threshold_and_is_calibrated(spark, sample):
    orders_pdf = predictions.predict_late_delivery(spark, sample).toPandas()
    assert compute_roc_auc(orders_pdf.is_delayed, orders_pdf.delay_probability) >= 0.75
    assert orders_pdf.delay_probability.mean() == pytest.approx(
        orders_pdf.is_delayed.mean(), abs=0.05
    )


def test_features_do_not_leak_post_purchase_data(spark, data_root):
    snapshot = Snapshot(spark, str(data_root / "sf0.001"))
    silver_dfs = [
        clean_table(snapshot.raw(name), RULES[name])
        for name in ("orders", "order_items", "customers", "sellers")
    ]
    orders_df, *other_dfs = [*silver_dfs, snapshot.locations()]
    post_purchase_columns = [
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    masked_orders_df = orders_df.withColumns(
        dict.fromkeys(post_purchase_columns, F.lit(None).cast("timestamp"))
    )
    features_df, masked_features_df = (
        delivery.build_order_features(df, *other_dfs).select(
            "order_id", *delivery.NUMERIC_FEATURES, "tags"
        )
        for df in (orders_df, masked_orders_df)
    )
    assert_rows(features_df, masked_features_df)


def test_sentiment_model_meets_auc_threshold(spark, sample):
    reviews_pdf = predictions.predict_negative_reviews(spark, sample).toPandas()
    assert (
        reviews_pdf.negative_probability.between(0, 1).all()
        and reviews_pdf.is_negative.isna().any()
    )
    labeled_pdf = reviews_pdf.dropna()
    assert (
        compute_roc_auc(
            labeled_pdf.is_negative.astype(bool), labeled_pdf.negative_probability
        )
        >= 0.78
    )


def test_sentiment_model_ignores_case_and_does_not_truncate_comments(spark, tmp_path):
    # The review comments are synthetic.
    schema = f"{sentiment.MESSAGE} string, is_negative boolean"
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    sentiment.train_sentiment_model(
        create_local_df(spark, [("broken", True), ("fine", False)] * 9, schema),
        str(tmp_path),
    )
    comments = [
        "broken",
        "  BROKEN ",
        "well " * 9000 + "broken",
        "well " * 9000 + "fine",
        " ",
    ]
    scored_df = load_model(spark, str(tmp_path)).transform(
        create_local_df(spark, [(text, None) for text in comments], schema)
    )
    (
        lowercase_score,
        uppercase_score,
        long_negative_score,
        long_positive_score,
        blank_score,
    ) = [row[0] for row in scored_df.select(positive_probability()).collect()]
    assert (
        lowercase_score == uppercase_score
        and long_positive_score < blank_score < long_negative_score
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast_pdf = predictions.forecast_category_sales(spark, sample).toPandas()
    sse = (
        forecast_pdf[["forecast_items", "baseline_items"]]
        .sub(forecast_pdf.actual_items, axis=0)
        .pow(2)
        .sum()
    )
    assert sse.forecast_items <= 0.9 * sse.baseline_items
    assert forecast_pdf.forecast_items.sum() == pytest.approx(
        forecast_pdf.actual_items.sum(), rel=0.25
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    first_day = date(2024, 10, 1)
    weekly_pattern = [10, 10, 10, 10, 4, 0, 12]
    history_rows = [
        ("toys", first_day + timedelta(offset), weekly_pattern[offset % 7])
        for offset in range(-70, 0)
        if weekly_pattern[offset % 7]
    ]
    ignored_rows = [
        ("toys", first_day, 999),
        ("new", first_day, 5),
        (None, date(2024, 9, 1), 99),
        ("toys", None, 99),
    ]
    mart_df = create_local_df(
        spark,
        history_rows + ignored_rows,
        "product_category_name string, sale_date date, total_items_sold long",
    )
    categories, dates, actual, baseline, forecast = zip(
        *sorted(forecast_category_sales(mart_df, first_day=first_day).collect()),
        strict=True,
    )
    assert set(categories) == {"toys"} and (dates[0], dates[-1]) == (
        first_day,
        date(2024, 10, 28),
    )
    assert list(actual) == [999] + [0] * 27 and list(baseline) == weekly_pattern * 4
    assert list(forecast) == pytest.approx(weekly_pattern * 4, rel=0.05)


def test_forecast_uses_full_sales_history(spark):
    mart_df = spark.sql(
        "SELECT 'toys' AS product_category_name, DATE '2024-10-01' AS sale_date, 70L AS total_items_sold"
    )
    weekly_df = mart_df.withColumn(
        "sale_date",
        F.expr("explode(sequence(sale_date - 280, sale_date - 7, INTERVAL 7 DAYS))"),
    )
    steady_total, slow_start_total = (
        forecast_category_sales(history_df, first_day=date(2024, 10, 1))
        .agg(F.sum("forecast_items"))
        .first()[0]
        for history_df in (weekly_df, weekly_df.where("month(sale_date) != 1"))
    )
    assert steady_total == pytest.approx(280) and slow_start_total > 285


def test_zone_clustering_converges_to_compact_clusters(spark, sample):
    zones_pdf = predictions.cluster_delivery_zones(spark, sample).toPandas()
    points = zones_pdf[["latitude", "longitude"]].to_numpy()
    weights = zones_pdf.customer_count.to_numpy()
    centroids = zones_pdf[["zone_latitude", "zone_longitude"]].to_numpy()
    assert set(zones_pdf.zone_number) == set(range(1, 13))
    for indices in zones_pdf.groupby("zone_number").indices.values():
        assert (
            np.linalg.norm(
                centroids[indices] - np.average(points[indices], 0, weights[indices]),
                axis=1,
            ).max()
            <= 0.01
        )
    distances = np.linalg.norm(points - centroids, axis=1)
    assert np.allclose(
        distances, np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    )
    assert weights @ distances**2 <= 0.3 * weights @ (
        (points - np.average(points, 0, weights)) ** 2
    ).sum(axis=1)


@pytest.mark.parametrize("positions", [5, 13, 200])
def test_zones_are_non_empty_and_independent_of_partitioning(spark, positions):
    locations_df = spark.range(400).selectExpr(
        "string(id) AS zip_code_prefix",
        f"sin(id % {positions}) * 9 AS latitude",
        f"id % {positions} / 9 AS longitude",
    )
    customers_df = spark.range(9000).selectExpr(
        "id AS customer_id", "string(least(id, 399)) AS customer_zip_code_prefix"
    )
    zones = collect_sorted_rows(cluster_delivery_zones(customers_df, locations_df))
    assert zones == collect_sorted_rows(
        cluster_delivery_zones(customers_df.repartition(3), locations_df.repartition(5))
    )
    assert {row[4] for row in zones} == set(range(1, min(positions, 12) + 1))
