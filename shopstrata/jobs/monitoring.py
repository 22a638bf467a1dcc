"""Metadata tables for monitoring an environment's ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.profiling import profile_cardinality
from shopstrata.operators.sketches import find_hot_keys
from shopstrata.plans import monitoring
from shopstrata.plans.cleaning import RULES
from shopstrata.plans.quality import count_duplicate_key_conflicts
from shopstrata.session import run_concurrently
from shopstrata.sources import landing
from shopstrata.sources.audit import audit_log
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import Manifest
from shopstrata.sources.table import Table


def monitor_loads(lake: Lakehouse) -> list[str]:
    """Overwrite the metadata tables on outages, volumes, late records and keys, and return their names."""
    bronze = {name: lake.bronze(name).read() for name in RULES}
    audit_df = audit_log(lake).read()
    reports = {
        "audit_backfill_counts": monitoring.audit_backfill_counts(audit_df, bronze),
        "audit_outages": monitoring.audit_outages(audit_df, bronze),
        "load_volume_anomalies": monitoring.load_volume_anomalies(bronze),
        "late_arrivals": monitoring.late_arrivals(bronze, lake.silver("orders").read()),
        "duplicate_key_conflicts": count_duplicate_key_conflicts(bronze),
        "column_cardinality": profile_cardinality(lake.spark, bronze),
        "hot_keys": find_hot_keys(bronze["order_items"], monitoring.ITEM_JOIN_KEYS),
    }
    run_concurrently(
        lake.spark, lambda name: lake.metadata(name).overwrite(reports[name]), reports
    )
    return list(reports)


def record_schema_versions(
    lake: Lakehouse, manifest: Manifest, arrivals: DataFrame | None = None
) -> Table:
    """Overwrite the metadata table ``schema_versions`` from the headers of all landed CSV files.

    ``arrivals`` provides ``path`` and ``landed_at`` for files whose modification time differs from their arrival time.
    """
    headers = landing.read_headers(lake.spark, manifest)
    table = lake.metadata("schema_versions")
    if arrivals is not None:
        joined_df = headers.withColumnRenamed("landed_at", "modified_at").join(
            arrivals, "path", "left"
        )
        headers = joined_df.withColumn(
            "landed_at", F.coalesce("landed_at", "modified_at")
        )
    table.overwrite(monitoring.schema_versions(headers))
    return table
