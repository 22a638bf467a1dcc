"""Tests for comparing environments and bootstrapping one from a point-in-time bronze snapshot."""

import pytest
from pyspark.sql import functions as F

from shopstrata import Lakehouse
from shopstrata.jobs.comparison import compare_environments
from shopstrata.operators import sieve
from shopstrata.session import create_local_df
from shopstrata.streaming.batches import process_available
from tests.support import (
    assert_rows,
    bronze,
    collect_sorted_rows,
    list_parquet_files,
    parse_utc,
)
from tests.volumes import ROW_COUNT, generate_bronze_rows, shuffling_at_most


def create_lakehouse_pair(lake, prod_df, test_df) -> list[Lakehouse]:
    lakes = [Lakehouse(lake.spark, lake.root, env) for env in ("prod", "test")]
    for env_lake, df in zip(lakes, (prod_df, test_df), strict=True):
        env_lake.silver("things").overwrite(df)
    return lakes


def test_comparison_shuffles_full_rows_only_when_they_differ(spark, lake):
    prod_df = generate_bronze_rows(spark, "order_items")
    test_df = prod_df.withColumn("price", F.expr("IF(order_id = md5('7'), '2', price)"))
    lakes = create_lakehouse_pair(lake, prod_df, test_df)
    with shuffling_at_most(spark, 50):
        report_df = compare_environments(*lakes, {("silver", "things"): ["order_id"]})
    assert_rows(
        report_df.filter("changed_values > 0"),
        [("things", "price", 0, 0, ROW_COUNT, 1, 1, None)],
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_comparison_handles_null_and_duplicate_keys_swapped_nulls_and_rounding(
    spark, lake, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(sieve, "_WORD_BITS", 2 - sieve._TOTAL_INDEX_BITS)
    duplicate_rows = [("twice", "a", None, 1.0)] * 2
    prod_rows = [
        (None, "a", "b", 1.0),
        ("moved", "a", None, 1.0),
        ("near", "a", "b", 1.0),
        *duplicate_rows,
    ]
    test_rows = [
        (None, "a", "b", 1.0),
        ("moved", None, "a", 1.0),
        ("near", "a", "b", 1.0 + 1e-12),
        *duplicate_rows,
    ]
    prod_rows, test_rows = prod_rows + [("gone", "a", "b", 1.0)] * 2, [
        *test_rows,
        ("added", "a", "b", 1.0),
    ]
    dfs = [
        create_local_df(spark, rows, "id string, a string, b string, amount double")
        for rows in (prod_rows, test_rows)
    ]
    report_df = compare_environments(
        *create_lakehouse_pair(lake, *dfs), {("silver", "things"): ["id"]}
    )
    change_counts = {"id": 0, "a": 1, "b": 1, "amount": 0}
    assert_rows(
        report_df,
        [
            ("things", name, 2, 1, 7, 1, count, None)
            for name, count in change_counts.items()
        ],
    )


def test_adopts_point_in_time_bronze_snapshot_without_copying(spark, lake, tmp_path):
    export_path = str(tmp_path / "exported")
    table = lake.bronze("sellers")
    streamed_rows = []
    bronze(
        spark, "sellers", "seller_id,loaded\ns1,2024-01-01\ns2,2024-02-01"
    ).write.parquet(export_path)
    table.adopt(export_path, before=parse_utc("2024-02-01"))
    assert not list_parquet_files(table.path)
    table.append(bronze(spark, "sellers", "seller_id\ns3", "2024-03-01"))
    stream_df = table.stream().select("seller_id")
    process_available(
        stream_df,
        lake.checkpoint("sellers"),
        lambda batch_df, _: streamed_rows.extend(collect_sorted_rows(batch_df)),
    )
    assert (
        collect_sorted_rows(table.read().select("seller_id"))
        == sorted(streamed_rows)
        == [("s1",), ("s3",)]
    )
    with pytest.raises(ValueError, match="only some of the rows"):
        table.folders()
