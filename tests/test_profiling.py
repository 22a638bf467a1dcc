"""Tests for profiling landing zone files."""

from datetime import date

from shopstrata.jobs.exploration import read_csv_inferred
from shopstrata.operators import profiling
from shopstrata.session import create_local_df
from tests.support import assert_rows, land

TYPE_INFERENCE_CASES = [
    ("007", "-2147483648", "int"),
    ("1", "2147483648", "bigint"),
    ("1", "9223372036854775808", "double"),
    (" 12 ", "1", "double"),
    (".5", "1e-3", "double"),
    ("2024-02-29", None, "date"),
    ("2024-02-29", "2024-03-01T08:15:00", "timestamp"),
    ("TRUE", "false", "boolean"),
    ("2023-02-29", "2024-03-01", "string"),
    ("2024", "2024-03-01", "string"),
    ("1", "12,50", "string"),
    ("1.5", "NaN", "string"),
    ("1d", "2f", "string"),
    ("1", "true", "string"),
    (None, None, "string"),
]


def test_infers_first_type_compatible_with_all_column_values(spark):
    *records, expected_types = zip(*TYPE_INFERENCE_CASES, strict=True)
    column_names = [f"column_{i}" for i in range(len(expected_types))]
    df = create_local_df(
        spark, records, ", ".join(f"{name} string" for name in column_names)
    )
    expected = [
        ("sample", name, data_type, 2)
        for name, data_type in zip(column_names, expected_types, strict=True)
    ]
    assert_rows(profiling.profile_schema(spark, {"sample": df}), expected)


def test_profiles_duplicates_and_nulls_for_populated_empty_and_zero_column_tables(
    spark,
):
    df = create_local_df(
        spark,
        [("1.5", "a"), ("1.50", "a"), ("1.5", "a"), ("2", None)],
        "`a.b` string, count string",
    )
    tables = {"full": df, "empty": df.limit(0), "headless": df.limit(0).select()}
    expected_counts = [("full", 4, 2, 2), ("empty", 0, 0, 0), ("headless", 0, 0, 0)]
    assert_rows(profiling.profile_duplicates(spark, tables), expected_counts)
    assert_rows(
        profiling.profile_row_counts(spark, tables),
        [row[:2] for row in expected_counts],
    )
    assert_rows(profiling.profile_nulls(spark, tables), [("full", "count", 1, 4, 25.0)])


def test_null_percent_rounds_half_up(spark):
    df = spark.range(20_000).selectExpr("IF(id < 201, NULL, 'x') AS text")
    assert profiling.profile_nulls(spark, {"sample": df}).first().null_percent == 1.01


def test_preview_returns_at_most_five_complete_records_per_table(spark):
    tables = {
        "long": [spark.range(3), spark.range(3, 9)],
        "short": [spark.range(2)],
        "empty": [spark.range(0)],
    }
    preview_df = profiling.preview_tables(spark, tables)
    expected = [("long", i) for i in range(1, 6)] + [("short", 1), ("short", 2)]
    assert_rows(preview_df.select("table_name", "preview_number"), expected)
    records = {
        row.record_json for row in preview_df.filter("table_name = 'long'").collect()
    }
    assert len(records) == 5 and records < {f'{{"id":{i}}}' for i in range(9)}


def test_reads_file_or_directory_with_inferred_schema(spark, tmp_path):
    land(
        tmp_path,
        {"a.csv": "id;day\n01;2024-03-01\n", "b.txt": "day;id\n2024-03-02;x\n"},
    )
    assert_rows(
        read_csv_inferred(spark, str(tmp_path / "a.csv"), ";"), [(1, date(2024, 3, 1))]
    )
    assert_rows(
        read_csv_inferred(spark, str(tmp_path), ";"),
        [("01", date(2024, 3, 1)), ("x", date(2024, 3, 2))],
    )
