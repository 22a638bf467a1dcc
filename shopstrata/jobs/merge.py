"""Incremental updates to silver tables: upserts, change feeds and SCD Type 2 histories.

Only existing rows whose key appears in the batch are compared with it. The rest pass through an anti join, which
needs no shuffle when the batch has few keys.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import (
    DAY,
    INGESTED_AT,
    MERGE_ACTION,
    MERGE_ID,
    MONTH,
    add_layer_timestamp,
)
from shopstrata.functions.measures import month_start
from shopstrata.operators.changes import build_change_feed
from shopstrata.operators.dedup import load_time, upsert_latest, deduplicate_by_key
from shopstrata.operators.history import (
    IS_CURRENT,
    EFFECTIVE_START,
    build_scd2_history,
    extend_scd2_history,
)
from shopstrata.operators.joins import join_null_safe, lookup_join, union_all
from shopstrata.plans.cleaning import RULES, apply_defaults_and_casts
from shopstrata.scratch import materialize
from shopstrata.sources import files
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.partitions import (
    distinct_partitions,
    partition_by_day,
    partition_by_month,
    in_partitions,
)
from shopstrata.sources.table import Table

# A change in any of these columns starts a new version in the table's SCD Type 2 history.
TRACKED_COLUMNS = {
    "customers": ("customer_zip_code_prefix", "customer_city", "customer_state"),
    "sellers": ("seller_zip_code_prefix", "seller_city", "seller_state"),
    "products": (
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
}


def upsert(
    table: Table, source_df: DataFrame, keys: Sequence[str], merge_id: str
) -> None:
    """Upsert typed bronze rows into a silver table, keeping the latest row for each key.

    The table is partitioned by ingestion day. A scan of its key columns finds the partitions that contain
    batch keys, and only those are rewritten. There are usually few, as most corrections affect recent rows.
    Each key in the batch is tagged with ``_merge_id``, and ``_merge_action`` records the action applied to it.
    """
    batch = add_layer_timestamp(source_df, "silver")
    merge_metadata = {MERGE_ID: F.lit(merge_id)}
    if not table.exists():
        initial_df = deduplicate_by_key(batch, keys).withColumns(
            {MERGE_ACTION: F.lit("inserted"), **merge_metadata}
        )
        table.overwrite(partition_by_day(initial_df, INGESTED_AT), DAY)
        return

    target_df, batch_keys = table.read(), source_df.select(*keys).distinct()
    days = None
    if table.is_stored_by(DAY):
        matched_days = join_null_safe(target_df, batch_keys, keys, "semi").select(DAY)
        days = distinct_partitions(
            matched_days.union(source_df.select(F.to_date(INGESTED_AT))), F.col(DAY)
        )
        target_df = target_df.filter(in_partitions(DAY, days))
    matched_df, unmatched_df = (
        join_null_safe(target_df, batch_keys, keys, how) for how in ("semi", "anti")
    )
    merged_df = upsert_latest(matched_df, batch, keys).withColumns(merge_metadata)
    if days is None:
        # The first merge partitions the table by day, and later rebuilds preserve that partitioning.
        table.overwrite(
            partition_by_day(union_all([unmatched_df, merged_df]), INGESTED_AT), DAY
        )
    else:
        table.overwrite_partitions(
            union_all([unmatched_df, partition_by_day(merged_df, INGESTED_AT)]),
            DAY,
            days,
        )


def capture_changes(lake: Lakehouse, name: str, since: datetime) -> Table:
    """Overwrite the silver table ``<name>_changes`` with the cleaned table's changes from its state at ``since``.

    Bronze is append-only, so only keys loaded since then can have changed, and only those are cleaned.
    """
    raw_df = lake.bronze(name).read()
    rule = RULES[name]
    is_old = F.col(INGESTED_AT) < since
    versions = apply_defaults_and_casts(raw_df, rule)
    versions = join_null_safe(
        versions,
        versions.filter(~is_old).select(*rule.keys).distinct(),
        rule.keys,
        "semi",
    )
    old_df = deduplicate_by_key(versions.filter(is_old), rule.keys)
    new_df = deduplicate_by_key(versions, rule.keys)
    table = lake.silver(f"{name}_changes")
    table.overwrite(
        add_layer_timestamp(build_change_feed(old_df, new_df, rule.keys), "silver")
    )
    return table


def rebuild_history(lake: Lakehouse, name: str) -> Table:
    """Overwrite the silver table ``<name>_history`` with the SCD Type 2 history of all bronze loads."""
    return _initialize_history(lake, name, lake.bronze(name).read())


def merge_into_history(lake: Lakehouse, name: str, raw_df: DataFrame) -> Table:
    """Close and insert versions in ``<name>_history`` for a bronze batch, with the same result as a full rebuild.

    Rows past the high watermark need only the existing history. Keys with late-arriving rows are recomputed from
    bronze, which must exist in that case. The table is partitioned by effective start month, and only partitions
    with a changed version are rewritten, so rows with unchanged tracked values cause no table write.
    """
    table = lake.silver(f"{name}_history")
    rule = RULES[name]
    tracked_columns = TRACKED_COLUMNS[name]
    if not table.exists():
        return _initialize_history(lake, name, raw_df)
    checkpoint = files.read_json_with_recovery(
        lake.spark, _get_checkpoint_path(lake, name)
    )
    if checkpoint is None:
        return rebuild_history(lake, name)
    [key], target_df, batch, time_range = (
        rule.keys,
        table.read(),
        apply_defaults_and_casts(raw_df, rule),
        _get_load_time_range(raw_df),
    )
    is_replay = (
        time_range == checkpoint["latest_batch"] and not lake.bronze(name).exists()
    )
    stale_dfs, rebuilt_dfs, load_times = [], [], [*checkpoint["through"], *time_range]

    def filter_by_keys(
        df: DataFrame, keys_df: DataFrame, how: str = "semi"
    ) -> DataFrame:
        return lookup_join(df, keys_df.select(key).distinct(), key, how)

    if (
        time_range
        and checkpoint["through"]
        and time_range[0] <= checkpoint["through"][0]
        and not is_replay
    ):
        late_keys = materialize(
            batch.filter(F.unix_micros(load_time(batch)) <= checkpoint["through"][0])
            .select(key)
            .distinct()
        )
        all_loads = filter_by_keys(
            apply_defaults_and_casts(lake.bronze(name).read(), rule), late_keys
        )
        stale_dfs, rebuilt_dfs = [filter_by_keys(target_df, late_keys)], [
            build_scd2_history(all_loads, key, tracked_columns)
        ]
        batch = filter_by_keys(batch, late_keys, "anti")
        load_times = [*load_times, *_get_load_time_range(all_loads)]
    current_df = filter_by_keys(target_df.filter(IS_CURRENT), batch)
    extended_df = extend_scd2_history(current_df, batch, key, tracked_columns).drop(
        "is_new"
    )

    signed_dfs = [
        df.drop(MONTH).withColumn("_sign", F.lit(-1)) for df in (*stale_dfs, current_df)
    ]
    signed_dfs += [
        df.withColumn("_sign", F.lit(1)) for df in (*rebuilt_dfs, extended_df)
    ]
    net_counts = (
        union_all(signed_dfs)
        .groupBy(extended_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
    )
    changes = materialize(net_counts.filter("_sign != 0"))
    # Checkpoint before the write, so a batch retried after a failure counts as late-arriving, which is always safe.
    _save_checkpoint(lake, name, load_times, time_range)
    if months := distinct_partitions(changes, month_start(EFFECTIVE_START)):
        unchanged_df = target_df.filter(in_partitions(MONTH, months)).join(
            changes, [key, EFFECTIVE_START], "anti"
        )
        added_df = partition_by_month(
            changes.filter("_sign > 0").drop("_sign"), EFFECTIVE_START
        )
        table.overwrite_partitions(union_all([added_df, unchanged_df]), MONTH, months)
    return table


def _initialize_history(lake: Lakehouse, name: str, raw_df: DataFrame) -> Table:
    [key] = RULES[name].keys
    table = lake.silver(f"{name}_history")
    time_range = _get_load_time_range(raw_df)
    _save_checkpoint(lake, name, time_range, time_range)
    table.overwrite(
        partition_by_month(
            build_scd2_history(
                apply_defaults_and_casts(raw_df, RULES[name]),
                key,
                TRACKED_COLUMNS[name],
            ),
            EFFECTIVE_START,
        ),
        MONTH,
    )
    return table


def _get_load_time_range(df: DataFrame) -> list[int]:
    """Return the minimum and maximum load time in microseconds, or an empty list if there are no rows."""
    load_micros = F.unix_micros(load_time(df))
    return [
        bound
        for bound in df.agg(F.min(load_micros), F.max(load_micros)).first()
        if bound is not None
    ]


def _save_checkpoint(
    lake: Lakehouse, name: str, load_times: list[int], time_range: list[int]
) -> None:
    files.write_json(
        lake.spark,
        _get_checkpoint_path(lake, name),
        {"through": sorted(load_times)[-1:], "latest_batch": time_range},
    )


def _get_checkpoint_path(lake: Lakehouse, name: str) -> str:
    return f"{lake.checkpoint(f'{name}_history_loads')}/merged.json"
