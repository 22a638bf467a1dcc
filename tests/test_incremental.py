"""Tests that merges and incremental refreshes match a full rebuild, even after reruns or interruptions."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shopstrata import Dataset, Manifest
from shopstrata.columns import get_data_columns
from shopstrata.jobs import merge
from shopstrata.jobs.gold import GOLD_TABLES
from shopstrata.jobs.sales_mart import get_staging_table, refresh_sales_mart
from shopstrata.jobs.silver import build_silver
from shopstrata.operators.changes import apply_changes, build_change_feed
from shopstrata.plans import restatement
from shopstrata.plans.cleaning import RULES, clean_table, apply_defaults_and_casts
from shopstrata.plans.marts import SALES_INPUTS, mart_sales_performance
from shopstrata.queries.snapshot import Snapshot, ingested_before, read_without_metadata
from shopstrata.session import create_local_df
from shopstrata.sources import files
from shopstrata.sources.table import Table
from shopstrata.streaming.ingest import LoadOptions, ingest_manifest
from tests.snapshots import write_edge_case_snapshot
from tests.stops import stopped_after
from tests.support import (
    assert_rows,
    bronze,
    land,
    collect_sorted_rows,
    list_parquet_files,
    parse_utc,
)

ORDERS_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp\n"
ITEMS_HEADER = "order_id,order_item_id,product_id,price\n"

# Three orders, each with a distinct purchase date (one null), customer and product.
SALES_CSVS = {
    "orders": ORDERS_HEADER
    + "o1,c1,delivered,2024-03-01\no2,c2,delivered,2024-03-02\no3,c3,delivered,",
    "order_items": ITEMS_HEADER + "o1,1,p1,10\no2,1,p2,20\no3,1,p3,30",
    "products": "product_id,product_category_name\np1,toys\np2,toys",
    "customers": "customer_id,customer_state\nc1,AA\nc2,AA",
}


@pytest.fixture
def odd(spark, tmp_path):
    return Snapshot(spark, str(write_edge_case_snapshot(tmp_path, seed=3)))


def upsert_sellers(table: Table, csv_rows: str, merge_id: str) -> None:
    updates_df = bronze(
        table.spark, "sellers", f"seller_id,seller_state,loaded\n{csv_rows}"
    )
    merge.upsert(table, updates_df, ["seller_id"], merge_id)


def recompute_sales_mart(lake):
    return mart_sales_performance(
        *[clean_table(lake.bronze(name).read(), RULES[name]) for name in SALES_INPUTS]
    )


def test_upsert_records_merge_action_and_rewrites_only_affected_partitions(lake):
    table = lake.silver("sellers")
    upsert_sellers(
        table,
        "idle,AA,2024-01-05\nmoved,AA,2024-02-05\nsame,AA,2024-02-05\n,AA,2024-02-05",
        "first",
    )
    january_files = {
        name for name in list_parquet_files(table.path) if "2024-01-05" in name
    }
    upsert_sellers(
        table,
        "moved,,2024-03-05\nsame,AA,2024-03-05\n,stale,2024-02-01\nnew,BB,2024-03-05",
        "second",
    )
    expected = [
        ("idle", "AA", "first", "inserted"),
        ("moved", None, "second", "updated"),
        ("same", "AA", "second", "unchanged"),
        (None, "AA", "second", "unchanged"),
        ("new", "BB", "second", "inserted"),
    ]
    assert_rows(
        table.read().select("seller_id", "seller_state", "_merge_id", "_merge_action"),
        expected,
    )
    assert january_files and january_files < list_parquet_files(table.path)


def test_single_row_upsert_rewrites_daily_partition_not_entire_month(spark, lake):
    table = lake.silver("sellers")
    upsert_sellers(
        table,
        "\n".join(f"s{i},AA,2024-01-{1 + i % 30:02}" for i in range(3000)),
        "first",
    )
    initial_files = list_parquet_files(table.path)
    upsert_sellers(table, "s7,BB,2024-01-31", "second")
    written_df = spark.read.parquet(
        *[
            f"{table.path}/{name}"
            for name in list_parquet_files(table.path) - initial_files
        ]
    )
    assert (written_df.count(), table.read().count()) == (100, 3000)


def test_out_of_order_and_interrupted_upserts_match_full_rebuild(lake, odd):
    rule = RULES["order_items"]
    table = lake.silver("order_items")
    items_df = apply_defaults_and_casts(odd.raw("order_items"), rule)
    batches = [
        items_df.filter(F.pmod(F.xxhash64("*"), 3) == batch) for batch in range(3)
    ]
    table.overwrite(
        clean_table(
            odd.raw("order_items").filter(ingested_before(parse_utc("2024-03-02"))),
            rule,
        )
    )
    merge.upsert(table, batches[2], rule.keys, "a")
    with stopped_after(files, "write_json"):
        merge.upsert(table, batches[0], rule.keys, "b")
    for batch in (batches[0], batches[1], batches[1].limit(0)):
        merge.upsert(table, batch, rule.keys, "c")
    assert_rows(read_without_metadata(table), clean_table(odd.raw("order_items"), rule))


def test_upsert_evolves_schema_with_new_column(spark, lake):
    table = lake.silver("sellers")
    upsert_sellers(table, "s1,AA,2024-01-05\ns2,AA,2024-02-05", "first")
    updates_df = bronze(
        spark, "sellers", "seller_id,seller_state\ns2,AA", "2024-03-05"
    ).withColumn("tier", F.lit("top"))
    merge.upsert(table, updates_df, ["seller_id"], "second")
    result_df = table.read().select("seller_id", "tier", "_merge_action")
    assert_rows(result_df, [("s1", None, "inserted"), ("s2", "top", "updated")])


def test_applying_change_feed_to_old_snapshot_yields_new_snapshot(lake, odd):
    lake.bronze("orders").adopt(odd.path("raw_orders"))
    raw_df = odd.raw("orders")
    rule = RULES["orders"]
    since = parse_utc("2024-10-01")
    change_feed_df = merge.capture_changes(lake, "orders", since).read()
    old_df = clean_table(raw_df.filter(ingested_before(since)), rule)
    new_df = clean_table(raw_df, rule)
    assert_rows(
        apply_changes(old_df, change_feed_df, rule.keys),
        new_df.select(get_data_columns(new_df)),
    )


def test_change_feed_handles_deletes_and_null_keys(spark):
    old_df = create_local_df(
        spark,
        [(1, "a", "b"), (2, "a", "b"), (None, "a", None)],
        "id int, x string, y string",
    )
    new_df = create_local_df(
        spark, [(1, "a", "b"), (3, None, None), (None, "z", "b")], old_df.schema
    )
    change_feed_df = build_change_feed(old_df, new_df, ["id"])
    changes_df = change_feed_df.select("id", "change_type", "changed_columns")
    assert_rows(
        changes_df, [(2, "delete", None), (3, "insert", None), (None, "update", "x,y")]
    )
    assert_rows(apply_changes(old_df, change_feed_df, ["id"]), new_df)


def test_history_adds_version_for_reverted_value_but_not_unchanged_value(spark, lake):
    csv_text = """
        customer_id,customer_unique_id,customer_state,loaded
        c1,u1,AA,2024-01-01
        c1,u2,AA,2024-01-02
        c1,u2,,2024-01-03
        c1,u2,AA,2024-01-04
    """
    lake.bronze("customers").append(bronze(spark, "customers", csv_text))
    jan_1, jan_3, jan_4 = (datetime(2024, 1, day) for day in (1, 3, 4))
    expected = [
        (1, "AA", jan_1, jan_3, False),
        (2, None, jan_3, jan_4, False),
        (3, "AA", jan_4, None, True),
    ]
    history_df = read_without_metadata(merge.rebuild_history(lake, "customers"))
    assert_rows(
        history_df.drop("customer_id", "customer_zip_code_prefix", "customer_city"),
        expected,
    )


def test_history_merge_is_idempotent_and_matches_full_rebuild(lake, odd):
    raw_df = odd.raw("products")
    is_before_cutoff = ingested_before(parse_utc("2024-03-01 12:00"))
    for _ in range(2):
        merge.merge_into_history(lake, "products", raw_df.filter(is_before_cutoff))
    with stopped_after(files, "write_json"):
        merge.merge_into_history(lake, "products", raw_df.filter(~is_before_cutoff))
    merged_rows = collect_sorted_rows(
        merge.merge_into_history(
            lake, "products", raw_df.filter(~is_before_cutoff)
        ).read()
    )
    lake.bronze("products").adopt(odd.path("raw_products"))
    assert_rows(merge.rebuild_history(lake, "products").read(), merged_rows)


@pytest.mark.parametrize(
    ("dataset", "late_rows", "rewritten"),
    [
        ("order_items", ITEMS_HEADER + "o1,1,p1,11\no3,2,p1,5", {"2024-03-01", None}),
        (
            "orders",
            ORDERS_HEADER + "o1,c1,delivered,2024-03-05\no3,c3,canceled,",
            {"2024-03-01", "2024-03-05", None},
        ),
        ("customers", "customer_id,customer_state\nc1,AA\nc2,BB", {"2024-03-02"}),
        ("products", "product_id,product_category_name\np1,toys\np3,garden", {None}),
    ],
    ids=["late items", "changed orders", "moved customer", "new product"],
)
def test_sales_mart_refresh_rewrites_only_affected_partitions(
    spark, lake, dataset, late_rows, rewritten
):
    for name, csv_text in SALES_CSVS.items():
        lake.bronze(name).append(bronze(spark, name, csv_text, "2024-04-01"))
    mart = refresh_sales_mart(lake)
    initial_files = set(mart.read().inputFiles())
    lake.bronze(dataset).append(bronze(spark, dataset, late_rows, "2024-04-02"))
    with stopped_after(Table, "overwrite_partitions"):
        refresh_sales_mart(lake)
    refresh_sales_mart(lake)

    assert_rows(read_without_metadata(mart), recompute_sales_mart(lake))
    changed_partitions = {
        name.split("/")[-3] for name in set(mart.read().inputFiles()) ^ initial_files
    }
    assert changed_partitions == {
        f"sale_date={day or '__HIVE_DEFAULT_PARTITION__'}" for day in rewritten
    }


def test_sales_mart_drops_change_reverted_between_interruption_and_retry(spark, lake):
    for name, csv_text in SALES_CSVS.items():
        lake.bronze(name).append(bronze(spark, name, csv_text, "2024-04-01"))
    refresh_sales_mart(lake)
    lake.bronze("customers").append(
        bronze(spark, "customers", "customer_id,customer_state\nc1,BB", "2024-04-02")
    )
    with stopped_after(Table, "overwrite_partitions"):
        refresh_sales_mart(lake)
    assert "BB" in {
        row.customer_state
        for row in lake.gold("mart_sales_performance").read().collect()
    }
    lake.bronze("customers").append(
        bronze(spark, "customers", "customer_id,customer_state\nc1,AA", "2024-04-03")
    )
    assert_rows(
        read_without_metadata(refresh_sales_mart(lake)), recompute_sales_mart(lake)
    )


@pytest.mark.parametrize("writes", [1, 2], ids=["after the lines", "after the mart"])
def test_restates_items_when_late_arriving_order_changes_date_after_interruption(
    spark, lake, writes
):
    for name, csv_text in (
        SALES_CSVS | {"order_items": SALES_CSVS["order_items"] + "\no4,1,p1,40"}
    ).items():
        lake.bronze(name).append(bronze(spark, name, csv_text, "2024-04-01"))
    refresh_sales_mart(lake)
    lake.bronze("orders").append(
        bronze(
            spark, "orders", ORDERS_HEADER + "o4,c1,delivered,2024-03-04", "2024-04-02"
        )
    )
    with stopped_after(Table, "overwrite_partitions", writes):
        refresh_sales_mart(lake)
    lake.bronze("orders").append(
        bronze(
            spark, "orders", ORDERS_HEADER + "o4,c1,delivered,2024-03-06", "2024-04-03"
        )
    )
    assert_rows(
        read_without_metadata(refresh_sales_mart(lake)), recompute_sales_mart(lake)
    )


def test_incremental_sales_mart_refresh_matches_full_rebuild(odd):
    lake = odd.lakehouse(*SALES_INPUTS)
    for cutoff in ("2024-01-01", "2024-03-01 12:00", "2024-10-01"):
        refresh_sales_mart(lake, before=parse_utc(cutoff))
    assert_rows(
        read_without_metadata(refresh_sales_mart(lake)), recompute_sales_mart(lake)
    )


def test_price_correction_rewrites_one_partition_without_older_bronze_facts(
    spark, lake, monkeypatch
):
    large_csvs = SALES_CSVS | {
        "orders": ORDERS_HEADER
        + "\n".join(f"o{i},c1,delivered,2024-03-{1 + i % 30:02}" for i in range(3000)),
        "order_items": ITEMS_HEADER + "\n".join(f"o{i},1,p1,10" for i in range(3000)),
    }
    for name, csv_text in large_csvs.items():
        lake.bronze(name).append(bronze(spark, name, csv_text, "2024-04-01"))
    refresh_sales_mart(lake)
    staging_table = get_staging_table(lake)
    initial_files = list_parquet_files(staging_table.path)
    for name, csv_text in {
        "orders": ORDERS_HEADER,
        "order_items": ITEMS_HEADER + "o7,1,p1,11",
    }.items():
        lake.bronze(name).append(bronze(spark, name, csv_text, "2024-04-02"), "late")
    expected_df = recompute_sales_mart(lake)
    original_read = Table.read

    def read_late_batch(table: Table):
        return (
            table.read_batches(["late"])
            if table in map(lake.bronze, restatement.FACT_DATASETS)
            else original_read(table)
        )

    monkeypatch.setattr(Table, "read", read_late_batch)
    assert_rows(read_without_metadata(refresh_sales_mart(lake)), expected_df)
    written_df = spark.read.parquet(
        *[
            f"{staging_table.path}/{name}"
            for name in list_parquet_files(staging_table.path) - initial_files
        ]
    )
    assert (written_df.count(), staging_table.read().count()) == (200, 6000)


def test_restatement_selects_only_input_rows_for_requested_date(spark):
    versions = {
        name: apply_defaults_and_casts(bronze(spark, name, csv_text), RULES[name])
        for name, csv_text in SALES_CSVS.items()
    }
    selected_inputs = restatement.select_inputs_for_dates(
        restatement.build_current_lines(versions), versions, ["2024-03-02"]
    )
    selected_keys = {
        name: collect_sorted_rows(df.select(RULES[name].keys[0]))
        for name, df in selected_inputs.items()
    }
    assert selected_keys == {
        "orders": [("o2",)],
        "order_items": [("o2",)],
        "customers": [("c2",)],
        "products": [("p2",)],
    }


def test_sales_mart_refresh_is_noop_without_new_data(spark, lake):
    for name, csv_text in SALES_CSVS.items():
        lake.bronze(name).append(bronze(spark, name, csv_text))
    initial_files = list_parquet_files(refresh_sales_mart(lake).path)
    mart = refresh_sales_mart(lake)
    assert list_parquet_files(mart.path) == initial_files
    assert_rows(
        mart.read().select("sale_date"),
        [(date(2024, 3, 1),), (date(2024, 3, 2),), (None,)],
    )


def test_full_rebuild_preserves_partitioning_for_incremental_jobs(spark, lake):
    for name, csv_text in SALES_CSVS.items():
        lake.bronze(name).append(bronze(spark, name, csv_text))
    merge.upsert(
        lake.silver("customers"),
        lake.bronze("customers").read(),
        ["customer_id"],
        "first",
    )
    refresh_sales_mart(lake)
    build_silver(lake, SALES_CSVS)
    assert GOLD_TABLES["mart_sales_performance"].build(lake).is_stored_by("sale_date")
    assert lake.silver("customers").is_stored_by("_day")


@pytest.mark.parametrize("files_per_batch", [1, 10_000])
def test_silver_and_history_agree_on_latest_row_regardless_of_batch_size(
    lake, tmp_path, files_per_batch
):
    manifest = Manifest(str(tmp_path), (Dataset("customers", "customers*.csv"),))
    for landing_month_by_state in ({"AA": "01", "BB": "03", "CC": "04"}, {"ZZ": "02"}):
        for state, month in landing_month_by_state.items():
            csv_text = f"customer_id,customer_zip_code_prefix,customer_city,customer_state\nc1,,,{state}\n"
            land(tmp_path, {f"customers/{state}.csv": csv_text})
            os.utime(
                tmp_path / f"customers/{state}.csv",
                (0, parse_utc(f"2024-{month}-01").timestamp()),
            )
        ingest_manifest(lake, manifest, LoadOptions(files_per_batch=files_per_batch))
    build_silver(lake, ["customers"])
    history_df = (
        merge.rebuild_history(lake, "customers")
        .read()
        .select("version_number", "customer_state", "is_current")
    )
    assert_rows(
        history_df,
        [(1, "AA", False), (2, "ZZ", False), (3, "BB", False), (4, "CC", True)],
    )
    assert_rows(lake.silver("customers").read().select("customer_state"), [("CC",)])


def test_history_merge_writes_only_monthly_partitions_with_changed_versions(
    spark, lake
):
    def merge_seller_history(csv_rows: str) -> Table:
        updates_df = bronze(
            spark, "sellers", f"seller_id,seller_state,loaded{csv_rows}"
        )
        return merge.merge_into_history(lake, "sellers", updates_df)

    table = merge_seller_history(
        "".join(f"\ns{i},AA,2024-0{1 + i % 6}-01" for i in range(600))
    )
    initial_files = list_parquet_files(table.path)
    merge_seller_history("".join(f"\ns{i},AA,2024-07-01" for i in range(600)))
    assert list_parquet_files(table.path) == initial_files
    merge_seller_history("\ns0,BB,2024-08-01\ns1,AA,2024-08-01")
    written_df = spark.read.parquet(
        *[
            f"{table.path}/{name}"
            for name in list_parquet_files(table.path) - initial_files
        ]
    )
    assert (written_df.count(), table.read().count()) == (101, 601)
