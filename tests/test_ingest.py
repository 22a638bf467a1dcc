"""Tests for ingesting landing zone files into the bronze layer."""

import gzip
import json
import os
import uuid

import pytest

from shopstrata import Dataset, Lakehouse, Manifest, scratch
from shopstrata.plans.monitoring import file_control_totals
from shopstrata.sources.archive import unpack_archive
from shopstrata.sources.audit import AUDIT_SCHEMA, audit_log
from shopstrata.sources.landing import read_headers
from shopstrata.sources.manifest import ManifestError
from shopstrata.streaming.ingest import LoadOptions, ingest_manifest
from tests.support import assert_rows, land, list_parquet_files, parse_utc


@pytest.fixture
def zone(tmp_path):
    return tmp_path / "landing"


def load(lake, zone, dataset_names=("notes",), **options):
    manifest = Manifest(
        str(zone), tuple(Dataset(name, f"{name}*.csv") for name in dataset_names)
    )
    results = ingest_manifest(lake, manifest, LoadOptions(**options))
    return [(result.status, result.records_inserted) for result in results]


def refuse(dataset: str, records: int) -> None:
    raise OSError('it\'s "down" ' * 50)


def test_adds_lineage_columns(lake, zone):
    land(zone, {"notes/a b+%.csv": "id\n1\n1\n"})
    os.utime(zone / "notes/a b+%.csv", (0, parse_utc("2024-05-06").timestamp()))
    assert load(lake, zone, run_id="night") == [("SUCCESS", 2)]
    bronze_df = lake.bronze("notes").read()
    assert bronze_df.columns == [
        "id",
        "_ingestion_timestamp",
        "_source_file",
        "_landed_at",
        "_run_id",
    ]
    lineage_df = bronze_df.selectExpr(
        "_source_file",
        "string(_landed_at)",
        "_run_id",
        "_ingestion_timestamp > _landed_at",
    )
    assert_rows(
        lineage_df,
        [(f"file:{zone}/notes/a b+%.csv", "2024-05-06 00:00:00", "night", True)] * 2,
    )


def test_ingests_each_file_once_regardless_of_modification_time(lake, zone):
    land(zone, {"notes/a.csv": "id\n1\n"})
    load(lake, zone)
    assert load(lake, zone) == [("SUCCESS", 0)]
    land(zone, {"notes/a.csv": "id\nchanged\n", "notes/copy.csv": "id\n1\n"})
    os.utime(zone / "notes/copy.csv", (0, parse_utc("2001-01-01").timestamp()))
    assert load(lake, zone) == [("SUCCESS", 1)]
    assert_rows(lake.bronze("notes").read().select("id"), [("1",), ("1",)])


def test_schema_evolution_adds_columns_without_rewriting_files(lake, zone):
    land(zone, {"notes/a.csv": "id,text\n1,a\n"})
    load(lake, zone)
    initial_files = list_parquet_files(lake.bronze("notes").path)
    land(
        zone,
        {
            "notes/b.csv": "TEXT,channel,id\nb,web,2\n",
            "notes/header_only.csv": "id,later\n",
        },
    )
    load(lake, zone)
    bronze_df = lake.bronze("notes").read()
    assert bronze_df.columns[:4] == ["id", "text", "channel", "later"]
    assert_rows(
        bronze_df.select(bronze_df.columns[:4]),
        [("1", "a", None, None), ("2", "b", "web", None)],
    )
    assert initial_files < list_parquet_files(lake.bronze("notes").path)


def test_control_totals_use_per_file_header_columns(spark, lake, zone):
    land(
        zone,
        {
            "notes/a.csv": "id,text\n1,é🎉\n22,\n",
            "notes/b.csv": "TEXT,more\nabc\n",
            "blank/a.csv": "",
        },
    )
    manifest = Manifest(
        str(zone), (Dataset("notes", "notes*.csv"), Dataset("blank", "blank*.csv"))
    )
    ingest_manifest(lake, manifest)
    assert not lake.bronze("blank").exists()
    bronze_tables = {"notes": lake.bronze("notes").read()}
    totals_df = file_control_totals(read_headers(spark, manifest), bronze_tables).drop(
        "table_name", "_source_file"
    )
    assert_rows(
        totals_df,
        [("id", 2, 2, 3), ("text", 2, 1, 2), ("TEXT", 1, 1, 3), ("more", 1, 0, 0)],
    )


def test_retry_after_post_write_failure_ingests_exactly_once(lake, zone):
    land(zone, {f"notes/{i}.csv": f"id\n{i}\n" for i in range(3)})
    assert load(lake, zone, files_per_batch=2, after_write=refuse) == [("FAILED", 0)]
    assert lake.bronze("notes").read().count() == 2
    land(zone, {"notes/3.csv": "id\n3\n"})
    assert load(lake, zone, files_per_batch=2) == [("SUCCESS", 4)]
    assert_rows(
        lake.bronze("notes").read().select("id"), [("0",), ("1",), ("2",), ("3",)]
    )


def test_failed_dataset_is_logged_and_does_not_block_others(lake, zone):
    land(zone, {"notes/a.csv": "id\n1\n", "blank/a.csv": ""})
    dataset_names = ("missing", "../escape", "notes", "blank")
    assert load(lake, zone, dataset_names) == [
        ("FAILED", 0),
        ("FAILED", 0),
        ("SUCCESS", 1),
        ("SUCCESS", 0),
    ]
    audit_df = audit_log(lake).read()
    assert audit_df.schema == AUDIT_SCHEMA
    entries = audit_df.collect()
    assert len({uuid.UUID(entry.log_id) for entry in entries}) == 4
    assert all(entry.load_start_time < entry.load_end_time for entry in entries)
    assert {entry.table_name for entry in entries if entry.error_message == ""} == {
        "notes",
        "blank",
    }


def test_audit_log_truncates_error_message_and_preserves_quotes(lake, zone):
    land(zone, {"notes/a.csv": "id\n1\n"})
    load(lake, zone, after_write=refuse)
    load(lake, zone)
    expected = [("FAILED", ('it\'s "down" ' * 50)[:200]), ("SUCCESS", "")]
    assert_rows(audit_log(lake).read().select("status", "error_message"), expected)


def test_environments_sharing_a_landing_zone_are_isolated(lake, zone):
    prod_lake = Lakehouse(lake.spark, lake.root, "prod")
    land(zone, {"notes/a.csv": "id\n1\n"})
    load(lake, zone)
    land(zone, {"notes/b.csv": "id\n2\n"})
    assert load(prod_lake, zone) == [("SUCCESS", 2)]
    assert [env.bronze("notes").read().count() for env in (lake, prod_lake)] == [1, 2]
    assert [audit_log(env).read().count() for env in (lake, prod_lake)] == [1, 1]


def test_malformed_records_are_quarantined_once_across_retries(lake, zone):
    land(zone, {"notes/a.csv": "id,text\n1,\n2\n3,c,surplus\n"})
    load(lake, zone, quarantine_malformed=True, after_write=refuse)
    assert load(lake, zone, quarantine_malformed=True) == [("SUCCESS", 1)]
    assert_rows(lake.bronze("notes").read().select("id", "text"), [("1", None)])
    quarantined_df = (
        lake.quarantine("malformed_notes").read().select("record_text", "reason")
    )
    assert_rows(quarantined_df, [("2", "short"), ("3,c,surplus", "long")])


def test_files_with_special_names_are_ingested_once_with_original_paths(
    spark, lake, zone
):
    file_names = [
        "notes/_late.csv",
        "notes/.dot.csv",
        "notes/_old/a.csv",
        "notes/2025-01-02T03:00:00.csv",
    ]
    land(
        zone,
        {name: f"id\n{name}\n" for name in [*file_names, "notes/_temporary/0.csv"]},
    )
    for name in file_names:
        os.utime(zone / name, (0, parse_utc("2024-05-06").timestamp()))
    assert [load(lake, zone) for _ in range(2)] == [[("SUCCESS", 4)], [("SUCCESS", 0)]]
    bronze_df = (
        lake.bronze("notes")
        .read()
        .selectExpr("id", "_source_file", "string(_landed_at)")
    )
    assert_rows(
        bronze_df,
        [(name, f"file:{zone}/{name}", "2024-05-06 00:00:00") for name in file_names],
    )
    headers_df = read_headers(
        spark, Manifest(str(zone), (Dataset("notes", "notes*.csv"),))
    )
    assert_rows(headers_df.select("path"), bronze_df.select("_source_file"))


def test_very_wide_record_is_quarantined_as_long(lake, zone):
    land(zone, {"notes/a.csv": "id,text\n" + "," * 21_000 + "\n1,a\n"})
    assert load(lake, zone, quarantine_malformed=True) == [("SUCCESS", 1)]
    assert_rows(
        lake.quarantine("malformed_notes").read().select("record_text", "reason"),
        [("," * 21_000, "long")],
    )


def test_error_reports_root_cause_and_audit_table_has_comments(lake, zone):
    land(zone, {"notes/a.csv.gz": "not gzip"})
    [result] = ingest_manifest(
        lake, Manifest(str(zone), (Dataset("notes", "notes*.gz"),))
    )
    assert "inflate failed" in result.error_message
    assert (
        audit_log(lake).describe().comment
        and audit_log(lake).read().schema["status"].metadata["comment"]
    )


def test_ingests_from_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./data", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        scratch, "_shared_folder", lambda _: "viewfs://shop/data/scratch"
    )
    lake = Lakehouse(spark, "viewfs://shop/data/lake")
    zone = "viewfs://shop/data/landing"
    files = {
        "notes/a b.csv": "id,text\r\n1,a\r\n",
        "notes/_b.csv": "text,id\nb,2",
        "notes/empty.csv": "",
    }
    unpack_archive(
        spark.createDataFrame(files.items(), "file_path string, file_text string"), zone
    )
    assert (tmp_path / "landing/notes/a b.csv").read_bytes().decode() == files[
        "notes/a b.csv"
    ]

    (tmp_path / "landing/notes/c.csv.gz").write_bytes(gzip.compress(b"id\n3\n"))
    manifest = Manifest(zone, (Dataset("notes", "notes*.csv*"),))
    ingest_manifest(lake, manifest)
    assert_rows(
        lake.bronze("notes").read().select("id", "text"),
        [("1", "a"), ("2", "b"), ("3", None)],
    )
    assert_rows(
        read_headers(spark, manifest).select("header"),
        [(["id", "text"],), (["text", "id"],), (["id"],)],
    )


@pytest.mark.parametrize("pattern", ["notes*.csv", "notes_1.csv"])
def test_reads_manifest_from_json(lake, zone, tmp_path, pattern):
    dataset_config = {
        "table_name": "notes",
        "file_pattern": pattern,
        "has_header": "true",
        "delimiter": ";",
    }
    manifest_json = json.dumps(
        {
            "source_system": "shop",
            "landing_base_path": f"{zone}/",
            "datasets": [dataset_config],
        }
    )
    land(
        tmp_path,
        {"manifest.json": manifest_json, "landing/notes_1.csv": "id;text\n1;a,b\n"},
    )
    ingest_manifest(lake, str(tmp_path / "manifest.json"))
    assert_rows(lake.bronze("notes").read().select("id", "text"), [("1", "a,b")])


@pytest.mark.parametrize(
    "text",
    [None, "{", "[]", '{"landing_base_path": "x", "datasets": [{"table": "a"}]}'],
)
def test_missing_or_invalid_manifest_aborts_run(lake, tmp_path, text):
    land(tmp_path, {"manifest.json": text} if text else {})
    with pytest.raises(ManifestError):
        ingest_manifest(lake, str(tmp_path / "manifest.json"))
    assert lake.table_names("bronze") == []
