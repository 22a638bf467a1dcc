"""Helpers for building small test inputs and comparing results."""

import csv
import math
import textwrap
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstrata.plans.cleaning import RULES, clean_table
from shopstrata.session import create_local_df
from tests.snapshots import COLUMN_VALUES


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def bronze(
    spark: SparkSession, dataset: str, text: str, loaded: str = "2024-01-01"
) -> DataFrame:
    """Build a bronze DataFrame from CSV text.

    Omitted columns are null. An optional ``loaded`` column overrides the ingestion timestamp per row.
    """
    columns = list(COLUMN_VALUES[dataset])
    rows = [
        (
            *[record.get(name) or None for name in columns],
            parse_utc(record.get("loaded", loaded)),
            "sample.csv",
        )
        for record in csv.DictReader(textwrap.dedent(text).strip("\n").splitlines())
    ]
    schema = (
        "".join(f"{name} string, " for name in columns)
        + "_ingestion_timestamp timestamp, _source_file string"
    )
    return create_local_df(spark, rows, schema).coalesce(1)


def silver(spark: SparkSession, dataset: str, text: str) -> DataFrame:
    return clean_table(bronze(spark, dataset, text), RULES[dataset])


def land(landing_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(text.encode())


def list_parquet_files(path: str) -> set[str]:
    """Return a table's Parquet file paths relative to its directory. Spark never reuses file names across writes."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def connect_duckdb(snapshot_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a snapshot directory."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_path in Path(snapshot_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
    return connection


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.5f}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    return sorted(
        zip(
            *(column.to_pylist() for column in _to_arrow_table(result).columns),
            strict=True,
        ),
        key=_row_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | list[tuple]
) -> None:
    """Assert that rows match in any order, with a tolerance for rounding error in floating-point sums."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_row_sort_key)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that the result has the same column names, types and rows as a DuckDB query."""
    actual = _to_arrow_table(result)
    expected = _to_arrow_table(connection.sql(query).to_arrow_table())
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows(actual, collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
