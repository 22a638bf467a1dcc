"""Tests for boilerplate removal, validated against exact distinct site counts."""

from pyspark.sql import functions as F

from shopstrata.llm import queries
from shopstrata.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from shopstrata.llm.sql import WITHOUT_BOILERPLATE_SQL
from tests.llm.corpora import EDGE_CASE_ROWS, documents, create_duckdb_connection
from tests.support import assert_matches_sql, assert_rows, connect_duckdb


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.without_boilerplate(spark, str(data_dir)),
        connect_duckdb(data_dir),
        WITHOUT_BOILERPLATE_SQL,
    )


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    rows = [
        (1, "menu\n\nmine\nmine\nmine"),
        (2, " menu\r\n\nother\n"),
        (3, "menu"),
        (None, "menu\nmine\nother"),
    ]
    docs_df = documents(spark, rows).withColumn("n_removed", F.lit("old"))
    cleaned_df = remove_boilerplate(docs_df, site="doc_id", min_sites=2)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines"]
    expected = [
        (1, "\nmine\nmine\nmine", 5, 1),
        (2, "\nother\n", 4, 1),
        (3, "", 1, 1),
        (None, "mine\nother", 3, 1),
    ]
    assert_rows(cleaned_df.select("doc_id", "text", "n_lines", "n_removed"), expected)


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [3, *range(290, 311), 2000]
    lines_df = spark.range(1).select(F.explode(F.lit(site_counts)).alias("line_hash"))
    lines_df = lines_df.withColumn(
        "site", F.explode(F.sequence(F.col("line_hash"), 2 * F.col("line_hash") - 1))
    )
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df).repartition(4), min_sites=300, sketch_bits=7
    )
    assert_rows(
        boilerplate_df.select("line_hash", "exact"),
        [(n_sites, n_sites < 2000) for n_sites in site_counts if n_sites >= 300],
    )


def test_edge_case_rows_match_reference_sql(spark):
    rows = [
        (doc_id, text and f"footer\n{text}\nfooter") for doc_id, text in EDGE_CASE_ROWS
    ]
    docs_df = documents(spark, rows).withColumn(
        "source", F.col("doc_id").cast("string")
    )
    cleaned_df = remove_boilerplate(docs_df).select(
        "doc_id", "source", "text", "n_lines", "n_removed"
    )
    assert_matches_sql(
        cleaned_df,
        create_duckdb_connection(docs_df.select("doc_id", "source", "text")),
        WITHOUT_BOILERPLATE_SQL,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_boilerplate(documents(spark, []), site="site"), [])
