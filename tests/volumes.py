"""Helpers for asserting an upper bound on a job's shuffle bytes per row."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopstrata.plans.cleaning import RULES
from tests.snapshots import COLUMN_VALUES
from tests.support import session_settings

ROW_COUNT = 20_000


def generate_bronze_rows(
    spark: SparkSession,
    dataset: str,
    row_count: int = ROW_COUNT,
    ingested_at: str = "2024-04-01",
) -> DataFrame:
    """Generate synthetic bronze rows. The nth row of every dataset uses the same 32-digit hex ID for its join keys."""

    def build_column_expr(column: str) -> str:
        if column.endswith("_id") and column != "order_item_id":
            return "md5(string(id))"
        if RULES[dataset].types.get(column) == "timestamp":
            return "string(timestamp_seconds(1709251200 + id * 10))"
        return "'delivered'" if column == "order_status" else "'1'"

    lineage_exprs = (
        f"TIMESTAMP '{ingested_at}' AS _ingestion_timestamp",
        "'sample.csv' AS _source_file",
    )
    return spark.range(0, row_count, 1, 2).selectExpr(
        *[f"{build_column_expr(name)} AS {name}" for name in COLUMN_VALUES[dataset]],
        *lineage_exprs,
    )


@contextmanager
def shuffling_at_most(spark: SparkSession, bytes_per_row: int) -> Iterator[None]:
    """Disable auto-broadcast joins and assert that the block shuffles at most ``bytes_per_row * ROW_COUNT`` bytes."""
    sizes_before = _get_shuffle_file_sizes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    actual_bytes_per_row = (
        sum(
            size
            for file, size in _get_shuffle_file_sizes(spark).items()
            if file not in sizes_before
        )
        / ROW_COUNT
    )
    assert (
        actual_bytes_per_row <= bytes_per_row
    ), f"{actual_bytes_per_row:.0f} bytes were shuffled for each row"


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes
