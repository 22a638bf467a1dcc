"""End-to-end CLI tests for one environment, from adopting historical data and ingesting files to building reports."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopstrata import Lakehouse, cli
from shopstrata.cli import main
from shopstrata.jobs.gold import GOLD_TABLES, MARTS
from shopstrata.plans.cleaning import RULES
from shopstrata.plans.reconciliation import mart_control_totals
from shopstrata.queries import sql
from shopstrata.queries.snapshot import read_without_metadata
from shopstrata.sources.table import Table
from tests.stops import stopped_after
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    land,
    collect_sorted_rows,
)

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def run(lake: Lakehouse, *args) -> int:
    return main(["--root", lake.root, "--env", lake.env, *map(str, args)])


def write_manifest(landing_dir: Path, **overrides) -> Path:
    manifest = (
        json.loads((EXAMPLES_DIR / "manifest.json").read_text())
        | {"landing_base_path": str(landing_dir)}
        | overrides
    )
    land(landing_dir, {"manifest.json": json.dumps(manifest)})
    return landing_dir / "manifest.json"


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def manifest(sample, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for file in pq.read_table(sample / "landing_files.parquet").to_pylist():
        land(landing_dir, {file["file_path"]: file["file_text"]})
        os.utime(landing_dir / file["file_path"], (0, file["modified_at"].timestamp()))
    return write_manifest(landing_dir)


@pytest.fixture(scope="module")
def prod(spark, sample, manifest, tmp_path_factory):
    """Build a prod environment whose first refresh is interrupted while writing silver, then retried."""
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("lake")), "prod")
    for table in ("ingestion_audit_log", *(f"raw_{name}" for name in RULES)):
        run(lake, "adopt", table, sample / f"{table}.parquet")
    with stopped_after(Table, "overwrite"):
        run(lake, "refresh", "--manifest", manifest)
    assert (
        run(
            lake,
            "refresh",
            "--manifest",
            manifest,
            "--build",
            "marts",
            "star_schema",
            "reports",
        )
        == 0
    )
    return lake


def test_retried_refresh_builds_all_tables_without_duplicates(prod, sample):
    assert set(GOLD_TABLES) - set(prod.table_names("gold")) <= {"inventory_analytics"}
    totals_df = mart_control_totals(
        {mart.name: prod.gold(mart.name).read() for mart in MARTS}
    )
    assert_matches_sql(
        totals_df, connect_duckdb(sample), sql.load_statement("refresh_all_layers")
    )
    run_counts_df = (
        prod.metadata("pipeline_runs").read().groupBy("layer_name", "status").count()
    )
    expected = [
        ("bronze", "SUCCESS", 18),
        ("silver", "FAILED", 9),
        ("silver", "SUCCESS", 9),
    ]
    assert_rows(run_counts_df, [*expected, ("gold", "SUCCESS", len(GOLD_TABLES) - 1)])


def test_initial_refresh_builds_available_tables_and_reports_missing_datasets(
    lake, manifest, tmp_path, capsys
):
    source_files = [
        *manifest.parent.glob("shop_orders/*"),
        *manifest.parent.glob("shop_customers/*"),
    ]
    land(
        tmp_path,
        {f"{file.parent.name}/{file.name}": file.read_text() for file in source_files},
    )
    land(
        tmp_path,
        {"shop_sellers/blank.csv": "", "shop_products/narrow.csv": "product_id\np1\n"},
    )
    assert run(lake, "refresh", "--manifest", write_manifest(tmp_path)) == 1
    assert capsys.readouterr().out.count("FAILED") == 5
    assert lake.table_names("gold") == ["mart_logistics_performance"]


@pytest.mark.parametrize(
    "command",
    ["ingest --manifest missing.json", "silver missing", "check --rules missing.json"],
)
def test_missing_input_is_named_in_single_line_error(lake, command, capsys):
    assert run(lake, *command.split()) == 2
    [message] = capsys.readouterr().err.splitlines()
    assert "missing" in message


@pytest.mark.parametrize(
    "text", ["[]", '{"notes": {"key": ["id"]}}', '{"notes": {"keys": []}}']
)
def test_rejects_invalid_cleaning_rules(lake, tmp_path, text, capsys):
    land(tmp_path, {"rules.json": text})
    assert run(lake, "silver", "--rules", tmp_path / "rules.json") == 2
    assert "Cannot read the rules" in capsys.readouterr().err


def test_new_dataset_requires_only_configuration(prod, tmp_path):
    land(
        tmp_path,
        {
            "receipts/1.csv": "receipt_id,product_id,seller_id,received_at,units\nr1,p1,s1,2024-06-01,40\n"
        },
    )
    manifest_path = write_manifest(
        tmp_path,
        datasets=[{"table_name": "stock_receipts", "file_pattern": "receipts*.csv"}],
    )
    assert run(prod, "ingest", "--manifest", manifest_path) == 0
    run(
        prod,
        "silver",
        "stock_receipts",
        "--strict",
        "--rules",
        EXAMPLES_DIR / "cleaning_rules.json",
    )
    run(prod, "gold", "--build", "inventory")
    in_stock_df = prod.gold("inventory_analytics").read().where("units_on_hand > 0")
    assert_rows(in_stock_df.select("product_id", "units_on_hand"), [("p1", 40)])


def test_quality_checks_record_every_run_and_fail_on_rule_violation(prod, tmp_path):
    land(tmp_path, {"strict.json": '{"max_failed_share": 0}'})
    assert run(prod, "check", "--rules", EXAMPLES_DIR / "quality_rules.json") == 0
    assert run(prod, "check", "--rules", tmp_path / "strict.json") == 1
    checks_per_run_df = (
        prod.metadata("data_quality_results").read().groupBy("_run_id").count()
    )
    assert_rows(checks_per_run_df.select("count"), [(10,), (9,)])


def test_quarantine_routes_each_row_to_exactly_one_table_on_rerun(prod):
    for _ in range(2):
        run(prod, "quarantine")
    splits = [
        (
            prod.silver("order_items"),
            prod.silver("valid_order_items"),
            prod.quarantine("order_items"),
        ),
        (
            prod.bronze("order_reviews"),
            prod.bronze("sound_reviews"),
            prod.quarantine("order_reviews"),
        ),
    ]
    for source, valid, quarantined in splits:
        assert_rows(
            read_without_metadata(valid).union(
                read_without_metadata(quarantined).drop("reason", "reasons")
            ),
            read_without_metadata(source),
        )


@pytest.mark.parametrize(
    ("command", "layer", "table"),
    [
        ("update-sales", "gold", "mart_sales_performance"),
        ("stream customers", "silver", "customers"),
    ],
)
def test_incremental_job_preserves_rows_after_full_rebuild(prod, command, layer, table):
    rebuilt_rows = collect_sorted_rows(read_without_metadata(prod.table(layer, table)))
    assert run(prod, *command.split()) == 0
    assert_rows(read_without_metadata(prod.table(layer, table)), rebuilt_rows)


@pytest.mark.parametrize(
    ("command", "layer", "tables"),
    [
        ("history sellers", "silver", ["sellers_history"]),
        ("changes products --since 2024-12-01", "silver", ["products_changes"]),
        ("normalize", "silver", ["customer_addresses", "recovered_items"]),
        (
            "monitor --manifest {manifest}",
            "metadata",
            ["schema_versions", "audit_outages", "late_arrivals"],
        ),
    ],
)
def test_command_populates_output_tables(prod, manifest, command, layer, tables):
    assert run(prod, *command.format(manifest=manifest).split()) == 0
    assert not any(prod.table(layer, name).read().isEmpty() for name in tables)


def test_saved_models_score_open_orders_and_unrated_reviews(prod):
    run(prod, "train")
    run(prod, "score")
    predictions = (
        prod.gold("open_order_outlook")
        .read()
        .join(prod.silver("orders").read(), "order_id")
        .toPandas()
    )
    assert len(predictions) and predictions.delay_probability.between(0, 1).all()
    assert set(predictions.order_status) <= {"created", "processing", "shipped"}
    assert prod.gold("unrated_review_outlook").exists()


def test_prints_profiles_and_tables(prod, manifest, capsys):
    run(prod, "profile", "--manifest", manifest)
    run(prod, "show", "silver")
    run(prod, "show", "gold", "dim_date", "--rows", 1)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("customer_channel", "null_percent", "order_items\n", "iso_week")
    )


def test_quarantine_excludes_invalid_rows_from_marts_until_resolved(lake, tmp_path):
    initial_files = {
        "shop_orders/1.csv": "order_id,order_status,order_purchase_timestamp\no1,delivered,2024-03-01\n",
        "shop_order_items/1.csv": "order_id,order_item_id,product_id,seller_id,price,freight_value\n"
        "o1,1,p1,s1,10,0\no1,2,p1,s1,-1,0\no1,3,p2,s1,200,0\no1,4,p1,s1,3000\n",
        "shop_products/1.csv": "product_id\np1\n",
        "shop_sellers/1.csv": "seller_id;seller_state\ns1;AA\n",
    }
    for new_files, expected_revenue, quarantined_count in (initial_files, 10.0, 2), (
        {"shop_products/2.csv": "product_id\np2\n"},
        210.0,
        1,
    ):
        land(tmp_path, new_files)
        run(lake, "refresh", "--quarantine", "--manifest", write_manifest(tmp_path))
        assert_rows(
            lake.gold("mart_seller_performance").read().select("total_revenue"),
            [(expected_revenue,)],
        )
        assert lake.quarantine("order_items").read().count() == quarantined_count


def test_compare_reports_missing_tables_missing_columns_and_type_mismatches(
    spark, lake, capsys
):
    prod_lake = Lakehouse(spark, lake.root, "prod")
    prod_lake.silver("sellers").overwrite(
        spark.sql("SELECT 's1' AS seller_id, 1 AS tier, 1d AS share")
    )
    assert run(prod_lake, "compare") == 0
    lake.silver("sellers").overwrite(
        spark.sql(
            "SELECT 's1' AS seller_id, '1' AS tier, 1d + 1e-12 AS share, 2 AS age"
        )
    )
    lake.silver("orders").overwrite(spark.sql("SELECT 'o1' AS order_id"))
    assert run(lake, "compare") == 1
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "int in prod, string in test",
            "no column in prod",
            "no table in prod",
        )
    )
    assert "share" not in stdout


def test_long_report_is_not_truncated(spark, capsys):
    cli._print_report("numbers", spark.range(1500))
    assert "|1499|" in capsys.readouterr().out
