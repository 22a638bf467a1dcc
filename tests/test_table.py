"""Tests for table storage: schemas, partitions, interrupted writes and catalog views."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopstrata import Lakehouse
from shopstrata.session import create_local_df
from shopstrata.sources import files
from shopstrata.sources import table as table_module
from shopstrata.sources.catalog import register_views
from shopstrata.sources.table import TableNotReady
from tests.stops import stopped_after
from tests.support import assert_rows, land, list_parquet_files

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def days(spark, *rows):
    return create_local_df(spark, rows, "day date, sold int")


@pytest.fixture
def sales(lake):
    table = lake.gold("sales")
    table.overwrite(days(lake.spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)), "day")
    return table


def test_overwrite_adds_new_columns_and_keeps_existing_ones(spark, lake):
    table = lake.silver("notes")
    table.overwrite(spark.sql("SELECT 1 AS id, 'a' AS old"))
    table.overwrite(spark.sql("SELECT 2 AS id, 'b' AS new"))
    assert_rows(table.read().select("id", "old", "new"), [(2, None, "b")])


def test_table_is_readable_as_plain_parquet(spark, sales):
    assert_rows(spark.read.parquet(*sales.folders()), sales.read().select("sold"))


def test_empty_table_preserves_schema(spark, sales):
    sales.overwrite(days(spark), "day")
    assert sales.read().dtypes == [("day", "date"), ("sold", "int")]
    assert sales.read().isEmpty()


def test_append_with_same_batch_id_replaces_batch(spark, lake):
    table = lake.bronze("notes")
    for value, batch_id in (1, "first"), (2, "second"), (3, "second"):
        table.append(spark.sql(f"SELECT {value} AS id"), batch_id)
    assert_rows(table.read(), [(1,), (3,)])
    assert_rows(table.read_batches(["first"]), [(1,)])
    assert_rows(table.read_batches(["second"]), [(3,)])
    assert_rows(table.read_batches([]), [])
    with pytest.raises(TypeError, match="id is int"):
        table.append(spark.sql("SELECT 'x' AS id"))


def test_external_data_is_read_and_streamed_in_place(spark, lake, tmp_path):
    spark.sql("SELECT 1 AS id").write.parquet(str(tmp_path / "export"))
    exported_files = list_parquet_files(tmp_path / "export")
    table = lake.bronze("notes")
    streamed_rows = []
    table.adopt(str(tmp_path / "export"))
    table.append(spark.sql("SELECT 2 AS id, 'b' AS text"))
    writer = table.stream().writeStream.foreachBatch(
        lambda df, _: streamed_rows.extend(map(tuple, df.collect()))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sorted(streamed_rows) == [(1, None), (2, "b")]
    assert_rows(table.read(), streamed_rows)
    assert list_parquet_files(tmp_path / "export") == exported_files


def test_overwrite_partitions_replaces_or_clears_only_specified_partitions(
    spark, sales
):
    tuesday_files = {
        name for name in list_parquet_files(sales.path) if "2024-01-02" in name
    }
    sales.overwrite_partitions(
        days(spark, (MONDAY, 10)), "day", ["2024-01-01", None, "2030-01-01"]
    )
    assert_rows(sales.read(), [(MONDAY, 10), (TUESDAY, 2)])
    assert tuesday_files and tuesday_files < list_parquet_files(sales.path)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_overwrite_preserves_last_committed_version(spark, lake, partition_by):
    table = lake.gold("sales")
    failing_df = spark.range(8).selectExpr(
        "current_date() AS day", "IF(id < 7, 1, raise_error('disk full')) AS other"
    )

    def assert_overwrite_fails() -> None:
        with pytest.raises(Exception, match="disk full"):
            table.overwrite(failing_df.coalesce(1), partition_by)

    assert_overwrite_fails()
    with pytest.raises(TableNotReady):
        table.read()
    table.overwrite(days(spark, (MONDAY, 5)), partition_by)
    previous_version_df = table.read()
    register_views(lake)
    assert_overwrite_fails()
    for df in (table.read(), spark.table("dev_gold.sales")):
        assert_rows(df, [(MONDAY, 5)])
    assert table.overwrite(days(spark, (MONDAY, 6), (None, 7)), partition_by) == 2
    assert_rows(table.read(), [(MONDAY, 6), (None, 7)])
    assert_rows(previous_version_df, [(MONDAY, 5)])


@pytest.mark.parametrize("partitions", [None, ["2024-01-01", None]])
@pytest.mark.parametrize(
    ("owner", "step", "is_rewritten"),
    [(table_module, "_write", False), (files, "write_json", True)],
    ids=["written", "switched"],
)
def test_interrupted_overwrite_is_atomic(sales, partitions, owner, step, is_rewritten):
    monday_df = (
        sales.read()
        .filter(F.col("day") == MONDAY)
        .withColumn("sold", F.col("sold") * 10)
    )
    rewritten_rows = [(MONDAY, 10), (TUESDAY, 2)] if partitions else [(MONDAY, 10)]
    files_before = list_parquet_files(sales.path)
    with stopped_after(owner, step):
        (
            sales.overwrite_partitions(monday_df, "day", partitions)
            if partitions
            else sales.overwrite(monday_df, "day")
        )
    assert_rows(
        sales.read(),
        rewritten_rows if is_rewritten else [(MONDAY, 1), (TUESDAY, 2), (None, 3)],
    )
    assert len(list_parquet_files(sales.path) ^ files_before) == 1


def test_stream_processes_backlog_in_bounded_batches(spark, lake):
    table, batch_sizes = lake.bronze("notes"), []
    table.append(spark.range(0, 30, numPartitions=3))
    writer = table.stream(bytes_per_batch=1).writeStream.foreachBatch(
        lambda df, _: batch_sizes.append(df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_sizes == [10, 10, 10]


def test_table_falls_back_to_draft_metadata_after_interrupted_rename(lake, sales):
    Path(f"{sales.path}.json").rename(f"{sales.path}.json.draft")
    assert sales.read().count() == 3
    assert lake.table_names("gold") == ["sales"]
    sales.overwrite_partitions(days(lake.spark), "day", [None])
    assert sales.read().count() == 2


def test_overwrite_rejects_non_table_directory(spark, lake):
    table = lake.gold("reports")
    land(Path(table.path), {"notes.txt": "keep me"})
    with pytest.raises(FileExistsError):
        table.overwrite(spark.range(1))
    assert Path(table.path, "notes.txt").exists()


@pytest.mark.parametrize(
    ("env", "layer", "name"),
    [("..", "gold", "a"), ("dev", "tin", "a"), ("dev", "gold", "../a")],
)
def test_lakehouse_rejects_path_traversal_and_unknown_layers(
    spark, tmp_path, env, layer, name
):
    with pytest.raises(ValueError):
        Lakehouse(spark, str(tmp_path), env).table(layer, name)


def test_registered_views_are_queryable_with_sql(spark, lake, sales, tmp_path):
    spark.sql("SELECT 1 AS id").write.parquet(str(tmp_path / "export"))
    lake.bronze("notes").adopt(str(tmp_path / "export"))
    lake.bronze("notes").append(spark.sql("SELECT 2 AS id, 'b' AS `odd.name`"))
    lake.silver("nothing").create(days(spark).schema, comment="It's empty")
    lake.gold("total").overwrite(spark.range(1))
    assert register_views(lake) == [
        "dev_bronze.raw_notes",
        "dev_silver.nothing",
        "dev_gold.sales",
        "dev_gold.total",
    ]
    assert_rows(spark.table("dev_bronze.raw_notes"), [(1, None), (2, "b")])
    assert spark.table("dev_silver.nothing").dtypes == days(spark).dtypes
    assert spark.catalog.getTable("dev_silver.nothing").description == "It's empty"
    lake.gold("total").overwrite(spark.range(5, 6))
    assert_rows(spark.table("dev_gold.total"), [(5,)])
    sales.overwrite(days(spark, (MONDAY, 7)), "day")
    assert_rows(spark.sql("SELECT * FROM dev_gold.sales"), [(MONDAY, 7)])
