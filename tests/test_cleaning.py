"""Tests for bronze-to-silver cleaning. The invalid values are synthetic test data."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopstrata.functions.conversions import as_double, as_number, as_timestamp
from shopstrata.functions.text import record_hash, standard_city, standard_zip_prefix
from shopstrata.jobs.silver import UnparseableValuesError, build_silver
from shopstrata.plans.cleaning import RULES, CleaningRule, clean_table, clean_columns
from shopstrata.queries.snapshot import Snapshot
from shopstrata.session import create_local_df
from tests.snapshots import write_edge_case_snapshot
from tests.support import assert_rows, bronze, session_settings, silver, parse_utc


def apply_conversion(spark, convert, values):
    return dict(
        create_local_df(spark, zip(values), "text string")
        .select("text", convert(F.col("text")))
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_values_become_null_regardless_of_ansi_mode(spark, ansi):
    timestamp_cases = {
        " 2024-03-01T08:15:00 ": "2024-03-01 08:15:00",
        "2024-03-01": "2024-03-01 00:00:00",
    }
    timestamp_cases |= dict.fromkeys(
        [
            "2024",
            "08:15",
            "now",
            "01/03/2024",
            "2024-02-30",
            "0000-00-00 00:00:00",
            "",
            None,
        ]
    )
    numeric_cases = {" 12.50 ": 12.5, "-3.9": -3.9, "1e2": 100.0} | dict.fromkeys(
        ["12,50", "n/a", "", None]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_conversion(
                spark,
                lambda column: as_timestamp(column).cast("string"),
                timestamp_cases,
            )
            == timestamp_cases
        )
        assert apply_conversion(spark, as_double, numeric_cases) == numeric_cases
        assert apply_conversion(spark, as_number, ["NaN", "inf"]) == {
            "NaN": None,
            "inf": None,
        }
        assert (
            math.copysign(1, apply_conversion(spark, as_double, ["-0.0"])["-0.0"]) == 1
        )


def test_deduplication_keeps_entire_latest_row(spark):
    csv_text = """
        customer_id,customer_city,customer_state,loaded
        c1,old town,AA,2024-01-01
        c1,,BB,2024-01-02
        C1,other case,CC,2024-01-01
        ,first null,AA,2024-01-01
        ,second null,AA,2024-01-02
    """
    deduplicated_df = silver(spark, "customers", csv_text).select(
        "customer_id", "customer_city", "customer_state"
    )
    assert_rows(
        deduplicated_df,
        [("c1", None, "BB"), ("C1", "other case", "CC"), (None, "second null", "AA")],
    )


def test_deduplication_breaks_ties_by_smallest_row_after_conversion(spark):
    items_df = silver(
        spark,
        "order_items",
        "order_id,order_item_id,price\no1,1,n/a\no1,1,10\no1,1,9.5",
    )
    assert_rows(items_df.select("price"), [(9.5,)])
    products_df = silver(
        spark, "products", "product_id,product_category_name\np1,toys\np1,"
    )
    assert_rows(products_df.select("product_category_name"), [("Unknown",)])


def test_deduplication_prefers_latest_landed_file_within_batch(spark):
    raw_df = bronze(
        spark, "sellers", "seller_id,seller_state\ns1,AA\ns1,ZZ", loaded="2024-02-01"
    )
    landed_at = F.when(
        F.col("seller_state") == "ZZ", parse_utc("2024-01-20")
    ).otherwise(parse_utc("2024-01-10"))
    assert_rows(
        clean_table(
            raw_df.withColumn("_landed_at", landed_at), RULES["sellers"]
        ).select("seller_state"),
        [("ZZ",)],
    )


@pytest.mark.parametrize("name", RULES)
def test_cleaning_ignores_row_order_and_duplicates_and_yields_unique_keys(
    spark, tmp_path, name
):
    raw_df = Snapshot(spark, str(write_edge_case_snapshot(tmp_path, seed=2))).raw(name)
    rule = RULES[name]
    cleaned = clean_table(raw_df, rule).toArrow()
    assert_rows(
        cleaned,
        clean_table(
            raw_df.union(raw_df).repartition(5).sortWithinPartitions(F.rand(1)), rule
        ),
    )
    assert cleaned.group_by(list(rule.keys)).aggregate([]).num_rows == cleaned.num_rows


@pytest.mark.parametrize(
    "columns", [[], ["customer_id"], ["order_status", "order_approved_at"]]
)
@pytest.mark.parametrize("step", [1, -1], ids=["key first", "key last"])
def test_clean_columns_matches_projection_of_clean_table(
    spark, tmp_path, columns, step
):
    raw_df = Snapshot(spark, str(write_edge_case_snapshot(tmp_path, seed=2))).raw(
        "orders"
    )
    rule = RULES["orders"]
    raw_df = raw_df.select(raw_df.columns[::step])
    assert_rows(
        clean_columns(raw_df, rule, columns),
        clean_table(raw_df, rule).select("order_id", *columns),
    )


def test_new_table_requires_only_a_cleaning_rule(spark, lake):
    schema = "id string, `sent.at` string, extra string, _ingestion_timestamp timestamp, _source_file string"
    lake.bronze("returns").append(
        create_local_df(
            spark, [("1", "2024-03-01", "x", parse_utc("2024-03-02"), "a")] * 2, schema
        )
    )
    build_silver(
        lake, rules={"returns": CleaningRule(keys=["id"], timestamps=["sent.at"])}
    )
    silver_df = lake.silver("returns").read()
    assert silver_df.columns[3:] == [
        "_ingestion_timestamp",
        "_source_file",
        "_silver_timestamp",
    ]
    assert_rows(
        silver_df.select("id", "`sent.at`", "extra"), [("1", datetime(2024, 3, 1), "x")]
    )


def test_strict_mode_leaves_failed_table_unchanged_and_builds_others(spark, lake):
    lake.bronze("orders").append(bronze(spark, "orders", "order_id\no1"))
    build_silver(lake, ["orders"], strict=True)
    lake.bronze("orders").append(
        bronze(spark, "orders", "order_id,order_approved_at\no2,pending")
    )
    lake.bronze("products").append(
        bronze(spark, "products", "product_id,product_weight_g\np1,350")
    )
    with pytest.raises(
        UnparseableValuesError, match="orders.order_approved_at .'pending'."
    ):
        build_silver(lake, ["orders", "products"], strict=True)
    assert_rows(lake.silver("orders").read().select("order_id"), [("o1",)])
    assert lake.silver("products").read().count() == 1


def test_strict_mode_raises_on_first_unparseable_value(spark):
    raw_df = bronze(spark, "products", "product_id,product_weight_g\np1,heavy")
    with pytest.raises(
        Exception, match="Cannot read product_weight_g as double: heavy"
    ):
        clean_table(raw_df, RULES["products"], strict=True).collect()


def test_normalizes_city_names_and_zip_prefixes(spark):
    city_cases = dict.fromkeys(
        ["São Tomé", "Sa\u0303o Tome\u0301", "\tSAO \r\n TOME "], "sao tome"
    ) | {" \n": None}
    assert apply_conversion(spark, standard_city, city_cases) == city_cases
    zip_cases = {
        " 123 ": "00123",
        "123456": "123456",
        "12a": "12a",
        "١٢": "١٢",
        "": None,
    }
    assert apply_conversion(spark, standard_zip_prefix, zip_cases) == zip_cases


def test_record_hash_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ('a","y":"', None),
        (None, None),
    ]
    hashes_df = create_local_df(spark, rows, "x string, y string").select(
        record_hash(F.col("x"), F.col("y"))
    )
    assert hashes_df.dropna().distinct().count() == len(rows)
