"""Tests that validate approximate queries against exact results."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shopstrata.operators.sketches import find_hot_keys
from shopstrata.queries import profiles, reports, sql
from tests.snapshots import write_edge_case_snapshot
from tests.support import assert_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_root, tmp_path_factory):
    return (
        data_root / "sf0.01"
        if request.param == "sample"
        else write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))
    )


def run_exact_query(snapshot_dir, query: str) -> list[tuple]:
    return collect_sorted_rows(
        connect_duckdb(snapshot_dir).sql(sql.expand_references(query)).to_arrow_table()
    )


def approx_counts(*counts: int):
    return pytest.approx(counts, rel=0.05, abs=2)


def test_column_cardinality(spark, folder):
    query = """
        SELECT table_name, column_name, count(*), count(*) - count(value), max(length(value)), count(DISTINCT value)
        FROM ${bronze_cells} GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(
        profiles.approx_column_cardinality(spark, str(folder))
    )
    for actual, expected in zip(
        approx_rows, run_exact_query(folder, query), strict=True
    ):
        assert actual[:5] == expected[:5] and actual[5:] == approx_counts(*expected[5:])


def test_distinct_buyers(spark, folder):
    query = """
        WITH purchases AS (
            SELECT order_purchase_timestamp::DATE AS day, customer_unique_id AS buyer
            FROM ${clean_orders} JOIN ${clean_customers} USING (customer_id)
            WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
        )
        SELECT today, count(*) FILTER (WHERE day = today), count(DISTINCT buyer) FILTER (WHERE day = today),
            count(DISTINCT buyer) FILTER (WHERE day > today - 30), count(DISTINCT buyer)
        FROM (SELECT DISTINCT day AS today FROM purchases) JOIN purchases ON day <= today
        GROUP BY today
    """
    approx_rows = collect_sorted_rows(
        reports.approx_distinct_buyers(spark, str(folder))
    )
    for actual, expected in zip(
        approx_rows, run_exact_query(folder, query), strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == approx_counts(*expected[2:])


def test_delivery_percentiles(spark, folder):
    query = """
        SELECT customer_state, list_sort(list(epoch(order_delivered_customer_date - order_purchase_timestamp)))
        FROM ${clean_orders} JOIN ${clean_customers} USING (customer_id)
        WHERE order_status = 'delivered' AND order_delivered_customer_date - order_purchase_timestamp IS NOT NULL
        GROUP BY customer_state
    """
    approx_rows = collect_sorted_rows(
        reports.approx_delivery_percentiles(spark, str(folder))
    )
    for (state, count, *estimates), (expected_state, durations) in zip(
        approx_rows, run_exact_query(folder, query), strict=True
    ):
        assert (state, count) == (expected_state, len(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_preview_is_subset_of_source_records(spark, folder):
    source_records = run_exact_query(
        folder, "SELECT table_name, cell FROM ${landed_records}"
    )
    source_counts = Counter(
        (table, frozenset(cell for cell in cells if cell[1] is not None))
        for table, cells in source_records
    )
    preview_rows = profiles.profile_preview(spark, str(folder)).collect()
    assert (
        preview_rows
        and Counter(
            (row.table_name, frozenset(json.loads(row.record_json).items()))
            for row in preview_rows
        )
        <= source_counts
    )


def test_detects_hot_key_followed_by_many_rare_keys(spark):
    key_expr = "CASE WHEN id < 500 THEN 'hot' WHEN id < 999 THEN 'warm' WHEN id < 40000 THEN string(id) END AS key"
    assert_rows(
        find_hot_keys(spark.range(0, 50_000, 1, 3).selectExpr(key_expr), ["key"]),
        [("key", "hot", 500, 50_000)],
    )
