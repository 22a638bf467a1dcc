"""Tests that each stream converges to its batch result regardless of micro-batch boundaries or interruptions."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopstrata.queries import sql
from shopstrata.queries.snapshot import Snapshot, read_without_metadata
from shopstrata.sources.table import Table
from shopstrata.streaming import marts, silver
from shopstrata.streaming.recall import process_keyed_batches
from shopstrata.streaming.replay import consecutive_parts
from tests.snapshots import write_edge_case_snapshot
from tests.stops import stopped_after
from tests.support import (
    assert_matches_sql,
    assert_rows,
    bronze,
    connect_duckdb,
    list_parquet_files,
)

# Each case is (reference SQL name, streaming job, input datasets, Table method after which to inject a failure).
ORDER_INDEPENDENT_STREAMS = [
    (
        "stream_clean_orders",
        partial(silver.stream_into_silver, name="orders"),
        ["orders"],
        "overwrite_partitions",
    ),
    (
        "stream_new_geolocation_points",
        silver.stream_new_points,
        ["geolocation"],
        "append",
    ),
    (
        "stream_payment_mart",
        marts.stream_payment_mart,
        ["orders", "order_payments"],
        "overwrite_partitions",
    ),
    (
        "stream_seller_mart",
        marts.stream_seller_mart,
        ["orders", "order_items"],
        "overwrite_partitions",
    ),
    ("stream_review_windows", marts.stream_review_windows, ["order_reviews"], "append"),
    (
        "stream_customer_history",
        partial(silver.stream_into_history, name="customers"),
        ["customers"],
        "_save",
    ),
]
ORDER_DEPENDENT_STREAMS = [
    ("stream_order_status_changes", silver.stream_status_changes, ["orders"], "append"),
]


def scattered_parts(rows, parts):
    return [
        rows.filter(F.pmod(F.xxhash64("*"), parts) == bucket) for bucket in range(parts)
    ]


@pytest.mark.parametrize(
    ("cut", "statement", "job", "datasets", "write"),
    [
        *[
            pytest.param(scattered_parts, *case, id=case[0])
            for case in ORDER_INDEPENDENT_STREAMS
        ],
        *[
            pytest.param(consecutive_parts, *case, id=case[0])
            for case in ORDER_DEPENDENT_STREAMS
        ],
    ],
)
def test_stream_recovers_from_failure_in_second_batch(
    spark, tmp_path, cut, statement, job, datasets, write
):
    snapshot = Snapshot(spark, str(write_edge_case_snapshot(tmp_path, seed=4)))
    lake = snapshot.lakehouse_with_silver("sellers")
    batches = {name: cut(snapshot.raw(name), 3) for name in datasets}

    def append_batch(batch_index: int) -> None:
        for name in datasets:
            lake.bronze(name).append(batches[name][batch_index])

    append_batch(0)
    job(lake)
    append_batch(1)
    with stopped_after(Table, write):
        job(lake)
    append_batch(2)
    table = job(lake)
    files_before_rerun = list_parquet_files(table.path)
    assert list_parquet_files(job(lake).path) == files_before_rerun
    assert_matches_sql(
        read_without_metadata(table),
        connect_duckdb(tmp_path),
        sql.load_statement(statement),
    )


def test_item_is_counted_when_order_arrives_and_retracted_on_cancellation(spark, lake):
    header = "order_id,order_status,order_purchase_timestamp\n"
    lake.silver("sellers").overwrite(bronze(spark, "sellers", "seller_id\ns1"))
    lake.bronze("orders").append(bronze(spark, "orders", header))
    lake.bronze("order_items").append(
        bronze(
            spark, "order_items", "order_id,order_item_id,seller_id,price\no1,1,s1,5"
        )
    )
    assert marts.stream_seller_mart(lake).read().isEmpty()
    lake.bronze("orders").append(
        bronze(spark, "orders", header + "o1,delivered,2024-03-01", "2024-03-09")
    )
    assert_rows(
        marts.stream_seller_mart(lake)
        .read()
        .select("items_dispatched", "total_revenue"),
        [(1, 5.0)],
    )
    lake.bronze("orders").append(
        bronze(spark, "orders", header + "o1,canceled,2024-03-01", "2024-03-10")
    )
    assert marts.stream_seller_mart(lake).read().isEmpty()


def test_batch_reads_only_earlier_batches_with_matching_keys(spark, lake):
    log, row_counts = lake.silver("log"), []

    def record_counts(batch) -> None:
        row_counts.append(
            (
                batch.rows.count(),
                log.read_batches(batch.related).count(),
                batch.earlier(log).count(),
            )
        )

    for ids in (
        [f"idle{i}" for i in range(1000)],
        ["a", "a", "b", ""],
        [""],
        ["a", "new", ""],
        ["a"],
    ):
        lake.bronze("orders").append(
            bronze(spark, "orders", "order_id,customer_id\n" + ",c\n".join([*ids, ""]))
        )
        process_keyed_batches(
            lake.bronze("orders").stream(),
            "order_id",
            log,
            lake.checkpoint("log"),
            record_counts,
        )
    assert row_counts == [(1000, 0, 0), (3, 0, 0), (0, 0, 0), (2, 3, 2), (1, 5, 3)]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (marts.stream_payment_mart, "string(sale_date)", ["2024-03-02"]),
        (marts.stream_seller_mart, "string(sale_date)", ["2024-03-02"]),
        (silver.stream_status_changes, "old_status", [None, None, "shipped"]),
    ],
)
def test_correction_skips_files_from_unrelated_batches(
    spark, lake, job, column, expected
):
    def process_order(order_row: str, ingestion_date: str) -> Table:
        csv_text = f"order_id,order_status,order_purchase_timestamp\n{order_row}"
        lake.bronze("orders").append(bronze(spark, "orders", csv_text, ingestion_date))
        return job(lake)

    csv_by_dataset = {
        "order_items": "order_id,order_item_id,seller_id\no1,1,s1",
        "order_payments": "order_id\no1",
    }
    for name in csv_by_dataset:
        lake.bronze(name).append(bronze(spark, name, "order_id"))
    lake.silver("sellers").overwrite(bronze(spark, "sellers", "seller_id\ns1"))
    silver_dir = Path(lake.silver("sellers").path).parent
    seller_files = list_parquet_files(str(silver_dir))
    process_order("idle,created,2024-01-01", "2024-01-02")
    unrelated_files = {
        silver_dir / name: (silver_dir / name).read_bytes()
        for name in list_parquet_files(str(silver_dir)) - seller_files
    }
    for file, content in unrelated_files.items():
        # Deliberately corrupt these files so the stream fails if it reads any of them.
        file.write_bytes(bytes(len(content)))
    for name, csv_text in csv_by_dataset.items():
        lake.bronze(name).append(bronze(spark, name, csv_text))
    process_order("o1,shipped,2024-03-01", "2024-03-05")
    table = process_order("o1,delivered,2024-03-02", "2024-03-09")
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert unrelated_files
    assert_rows(table.read().selectExpr(column), [(value,) for value in expected])
