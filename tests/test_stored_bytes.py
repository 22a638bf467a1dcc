"""Tests for the volume of data that jobs write."""

from pathlib import Path

from shopstrata.plans.marts import SALES_INPUTS
from shopstrata.queries.operations import EARLIER_STATE_CUTOFF, keep_last_good_tables
from shopstrata.queries.snapshot import ingested_before
from shopstrata.sources.table import Table
from tests.support import list_parquet_files
from tests.volumes import ROW_COUNT, generate_bronze_rows


def test_hex_ids_are_compressed_on_disk(spark, lake):
    table = lake.silver("orders")
    table.overwrite(generate_bronze_rows(spark, "orders").select("order_id"))
    assert (
        sum(
            Path(table.path, name).stat().st_size
            for name in list_parquet_files(table.path)
        )
        < 22 * ROW_COUNT
    )


def test_recovery_drill_appends_no_pre_cutoff_rows_to_bronze(
    spark, data_root, monkeypatch
):
    original_append = Table.append
    pre_cutoff_counts = []

    def counting_append(table, df):
        pre_cutoff_counts.append(
            df.filter(ingested_before(EARLIER_STATE_CUTOFF)).count()
        )
        return original_append(table, df)

    monkeypatch.setattr(Table, "append", counting_append)
    keep_last_good_tables(spark, str(data_root / "sf0.001"))
    assert pre_cutoff_counts == [0] * len(SALES_INPUTS)
