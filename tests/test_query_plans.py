"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest

from shopstrata.jobs.gold import GOLD_TABLES, MARTS, REPORTS, STAR_SCHEMA, build_gold
from shopstrata.operators.dedup import upsert_latest
from shopstrata.plans.cleaning import (
    RULES,
    clean_table,
    clean_columns,
    apply_defaults_and_casts,
)
from shopstrata.plans.monitoring import late_arrivals
from shopstrata.queries.snapshot import Snapshot
from shopstrata.scratch import materialize
from shopstrata.session import run_concurrently
from tests.snapshots import COLUMN_VALUES
from tests.support import get_executed_plan, session_settings

# Make Spark plan the small test tables as if they were large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def sample(spark, data_root):
    lake = Snapshot(spark, str(data_root / "sf0.001")).lakehouse_with_silver(*RULES)
    build_gold(
        lake,
        {GOLD_TABLES[name] for table in GOLD_TABLES.values() for name in table.gold},
    )
    return lake


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed silver tables in which one value of each foreign key accounts for a third of the rows."""

    def build_table(name: str):
        def build_column_expr(column: str) -> str:
            if column == RULES[name].keys[-1]:
                return "string(id)"
            if column.endswith("_id"):
                return f"string(IF(pmod(hash(id, '{column}'), 3) = 0, 0, id))"
            exprs_by_type = {
                "timestamp": "timestamp_seconds(1704067200 + id * 500)",
                "double": "id / 100",
            }
            return exprs_by_type.get(RULES[name].types.get(column), "'delivered'")

        lineage_exprs = (
            "timestamp_seconds(1704067200 + id * 500) AS _ingestion_timestamp",
            "'sample.csv' AS _source_file",
        )
        column_exprs = [
            f"{build_column_expr(column)} AS {column}" for column in COLUMN_VALUES[name]
        ]
        return name, materialize(
            spark.range(0, ROW_COUNT, 1, 8).selectExpr(*column_exprs, *lineage_exprs)
        )

    tables = dict(run_concurrently(spark, build_table, RULES))
    return {**tables, "raw_sellers": tables["sellers"]}


def get_query_plan(lake, table) -> str:
    with session_settings(
        lake.spark, {**LARGE_TABLE_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        df = table.plan(
            **{name: source.read() for name, source in table.inputs(lake).items()}
        )
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "table", [*MARTS, *STAR_SCHEMA, *REPORTS], ids=lambda table: table.name
)
def test_gold_plans_avoid_cross_joins_broadcasts_and_python_udfs(sample, table):
    assert not re.findall(
        "Cartesian|Broadcast|Python|Pandas|collect_list|collect_set",
        get_query_plan(sample, table),
    )


def test_sales_mart_pushes_down_status_filter_and_prunes_columns(sample):
    plan = get_query_plan(sample, GOLD_TABLES["mart_sales_performance"])
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(order_status,delivered\)", plan)
    assert not re.findall(
        "_source_file|order_approved_at|shipping_limit_date|customer_city|product_weight_g",
        plan,
    )
    assert "partial_sum" in plan


def test_seller_mart_aggregates_items_before_joining_sellers(sample):
    plan = get_query_plan(sample, GOLD_TABLES["mart_seller_performance"])
    assert plan.index("Join [seller_id") < plan.index("HashAggregate")


def test_cleaning_shuffles_once_after_partial_deduplication(sample):
    plan = get_executed_plan(
        clean_table(sample.bronze("order_items").read(), RULES["order_items"])
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_upsert_shuffles_once_after_partial_top_two_per_key(sample):
    rule = RULES["order_items"]
    batch_df = apply_defaults_and_casts(sample.bronze("order_items").read(), rule)
    plan = get_executed_plan(
        upsert_latest(sample.silver("order_items").read(), batch_df, rule.keys)
    )
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* 2, Partial", before_shuffle)


def test_cleaning_review_scores_prunes_comment_columns(sample):
    scores_df = clean_columns(
        sample.bronze("order_reviews").read(), RULES["order_reviews"], ["review_score"]
    )
    assert "review_comment" not in get_executed_plan(scores_df)


@pytest.mark.parametrize(
    ("name", "joins_on_a_hot_key"),
    [
        ("mart_sales_performance", 3),
        ("mart_customer_satisfaction", 2),
        ("mart_seller_performance", 1),
        ("fact_payments", 1),
        ("buyer_cohort_retention", 1),
        ("seller_revenue_as_of_sale", 3),
    ],
)
def test_skew_join_optimization_applies_to_every_hot_key_join(
    spark, skewed, name, joins_on_a_hot_key
):
    table = GOLD_TABLES[name]
    with session_settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(
            table.plan(
                **{source: skewed[source] for source in (*table.silver, *table.bronze)}
            )
        )
    assert plan.count("skew=true") == joins_on_a_hot_key


def test_skew_join_optimization_applies_directly_after_cleaning(spark, skewed):
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            late_arrivals(skewed, clean_table(skewed["orders"], RULES["orders"]))
        )
