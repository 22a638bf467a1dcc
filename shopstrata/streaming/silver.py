"""Streaming jobs that incrementally update silver tables from bronze."""

from shopstrata.jobs.merge import merge_into_history, upsert
from shopstrata.plans.cleaning import (
    RULES,
    CleaningRule,
    apply_defaults_and_casts,
    select_typed_versions,
)
from shopstrata.plans.order_status import detect_status_changes
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table
from shopstrata.streaming.batches import (
    process_available,
    process_available_deduplicated,
)
from shopstrata.streaming.recall import KeyedBatch, process_keyed_batches


def stream_into_silver(
    lake: Lakehouse, name: str, rule: CleaningRule | None = None
) -> Table:
    """Upsert new bronze rows into their silver table, ignoring rows older than the stored version."""
    rule, table = rule or RULES[name], lake.silver(name)
    process_available(
        apply_defaults_and_casts(lake.bronze(name).stream(), rule),
        lake.checkpoint(f"silver_{name}"),
        lambda batch_df, batch_name: upsert(table, batch_df, rule.keys, batch_name),
    )
    return table


def stream_into_history(lake: Lakehouse, name: str) -> Table:
    """Close and insert versions in the silver table ``<name>_history`` as loads arrive, even out of order."""
    checkpoint = lake.checkpoint(f"{name}_history")
    process_available(
        lake.bronze(name).stream(),
        checkpoint,
        lambda df, _: merge_into_history(lake, name, df),
    )
    return lake.silver(f"{name}_history")


def stream_new_points(lake: Lakehouse) -> Table:
    """Deduplicate geolocation points and append new ones to the silver table ``geolocation_points``."""
    rule = RULES["geolocation"]
    table = lake.silver("geolocation_points")
    points_df = apply_defaults_and_casts(
        lake.bronze("geolocation").stream(), rule
    ).select(*rule.keys)
    process_available_deduplicated(
        points_df, lake.checkpoint("geolocation_points"), table.append
    )
    return table


def stream_status_changes(lake: Lakehouse) -> Table:
    """Append an event to the silver table ``order_status_changes`` whenever a load changes an order's status.

    An order's latest event holds its status and count, and is looked up only in batches that contained the order.
    """
    table = lake.silver("order_status_changes")
    loads_table = lake.silver("order_status_loads")

    def append_events(batch: KeyedBatch) -> None:
        table.append(
            detect_status_changes(
                batch.rows, batch.earlier(table) if batch.related else None
            ),
            batch.name,
        )

    # Events depend on load order, so process all available data in a single batch.
    statuses_df = select_typed_versions(
        lake.bronze("orders").stream(bytes_per_batch=None),
        RULES["orders"],
        ["order_status"],
    )
    process_keyed_batches(
        statuses_df,
        "order_id",
        loads_table,
        lake.checkpoint("order_status_changes"),
        append_events,
    )
    return table
