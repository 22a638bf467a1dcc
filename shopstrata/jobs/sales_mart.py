"""Incremental refresh of the sales mart."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import INGESTED_AT, add_layer_timestamp
from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.operators.joins import union_all
from shopstrata.plans import restatement
from shopstrata.plans.cleaning import RULES, select_typed_versions
from shopstrata.plans.marts import SALES_INPUTS
from shopstrata.sources import files
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.partitions import partition_by_sale_date
from shopstrata.sources.table import Table


def refresh_sales_mart(lake: Lakehouse, before: datetime | None = None) -> Table:
    """Update ``mart_sales_performance`` from bronze, rewriting only the sale date partitions that new rows can affect.

    The first run stages all current orders and items by sale date and builds the full mart from them. Later runs
    read only new orders and items from bronze. Rows ingested at or after ``before`` are deferred to a later run.

    Pending dates are checkpointed before any data is written, and the high watermarks advance only at the end. An
    interrupted run is therefore safe to retry, even if newer rows have since reverted its changes.
    """
    mart = lake.gold("mart_sales_performance")
    staging_table = get_staging_table(lake)
    checkpoint_path = f"{lake.checkpoint('mart_sales_performance')}/progress.json"
    versions = {
        name: select_typed_versions(lake.bronze(name).read(), RULES[name], columns)
        for name, columns in SALES_INPUTS.items()
    }
    if before:
        versions = {
            name: df.filter(F.col(INGESTED_AT) < before)
            for name, df in versions.items()
        }

    checkpoint = files.read_json_with_recovery(lake.spark, checkpoint_path)
    if checkpoint is None or not mart.is_stored_by("sale_date"):
        new_watermarks = _get_high_watermarks(versions)
        staging_table.overwrite(
            _repartition_lines(restatement.build_current_lines(versions)), "sale_date"
        )
        mart.overwrite(
            _partition_mart_by_date(
                restatement.sales_mart(
                    staging_table.read(), versions, staging_table.partitions()
                )
            ),
            "sale_date",
        )
        files.write_json(
            lake.spark, checkpoint_path, {"read_through": new_watermarks, "due": []}
        )
        return mart

    watermarks = checkpoint["read_through"]
    pending_dates = set(checkpoint["due"])
    staged_df = staging_table.read()
    is_new = {
        name: restatement.ingested_after(watermarks.get(name)) for name in versions
    }
    new_versions = {name: df.filter(is_new[name]) for name, df in versions.items()}
    new_watermarks = _get_high_watermarks(new_versions)
    affected_dates = (
        restatement.find_dates_affected_by_facts(staged_df, new_versions)
        if new_watermarks.keys() & restatement.FACT_DATASETS
        else {}
    )
    pending_dates.update(date for date, has_sale in affected_dates.items() if has_sale)
    for name in new_watermarks.keys() & restatement.DIMENSION_DATASETS:
        pending_dates.update(
            restatement.find_dates_affected_by_dimension(
                staged_df, name, versions[name], is_new[name]
            )
        )
    files.write_json(
        lake.spark,
        checkpoint_path,
        {"read_through": watermarks, "due": list(pending_dates)},
    )

    if affected_dates:
        staging_table.overwrite_partitions(
            _repartition_lines(
                restatement.upsert_lines(staged_df, new_versions, affected_dates)
            ),
            "sale_date",
            affected_dates,
        )
    if pending_dates:
        mart.overwrite_partitions(
            _partition_mart_by_date(
                restatement.sales_mart(staging_table.read(), versions, pending_dates)
            ),
            "sale_date",
            pending_dates,
        )
    files.write_json(
        lake.spark,
        checkpoint_path,
        {"read_through": watermarks | new_watermarks, "due": []},
    )
    return mart


def get_staging_table(lake: Lakehouse) -> Table:
    """Return the staging table of current orders and items by sale date, stored in the job's checkpoint directory."""
    return Table(lake.spark, f"{lake.checkpoint('mart_sales_performance')}/lines")


def _repartition_lines(lines: DataFrame) -> DataFrame:
    """Rebalance by sale date, so low-volume dates get one file and high-volume dates are split across tasks."""
    return unpack_ids(pack_ids(lines).hint("rebalance", "sale_date"))


def _partition_mart_by_date(mart: DataFrame) -> DataFrame:
    return partition_by_sale_date(add_layer_timestamp(mart, "gold"))


def _get_high_watermarks(versions: Mapping[str, DataFrame]) -> dict[str, int]:
    load_times = union_all(
        df.select(F.lit(name).alias("name"), INGESTED_AT)
        for name, df in versions.items()
    )
    return dict(
        load_times.groupBy("name").agg(F.unix_micros(F.max(INGESTED_AT))).collect()
    )
