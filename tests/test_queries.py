"""Run every query on sample, edge-case and empty snapshots, and compare it with its reference SQL if it has any."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from shopstrata.queries import (
    incremental,
    ingestion,
    marts,
    operations,
    predictions,
    profiles,
    quality,
    reports,
    silver,
    sql,
    star_schema,
    streams,
)
from tests.snapshots import write_edge_case_snapshot
from tests.support import assert_matches_sql, connect_duckdb

MODULES = (
    ingestion,
    silver,
    marts,
    profiles,
    quality,
    incremental,
    star_schema,
    reports,
    streams,
    predictions,
)
QUERIES = {
    name: query
    for module in (*MODULES, operations)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "sample": data_root / "sf0.001",
        "odd": write_edge_case_snapshot(tmp_path_factory.mktemp("odd")),
        "empty": write_edge_case_snapshot(tmp_path_factory.mktemp("empty"), rows=0),
    }


@pytest.fixture(scope="module")
def connections(folders):
    return {snapshot: connect_duckdb(folder) for snapshot, folder in folders.items()}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected case. Queries run concurrently because one small query leaves most cores idle."""

    def run_query(name: str, snapshot: str):
        return QUERIES[name](spark, str(folders[snapshot])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["snapshot"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(results, connections, name, snapshot):
    assert_matches_sql(
        results[name, snapshot].result(),
        connections[snapshot],
        sql.load_statement(name),
    )


@pytest.mark.parametrize("snapshot", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in sql.names()])
def test_estimate_is_never_missing(results, name, snapshot):
    result = results[name, snapshot].result()
    assert result.num_rows or snapshot == "empty"
    assert not result.columns[-1].to_pandas().isna().any()
