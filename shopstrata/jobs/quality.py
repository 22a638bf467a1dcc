"""Jobs that record data quality results and quarantine invalid rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import RUN_ID, add_layer_timestamp
from shopstrata.jobs.silver import write_silver_table
from shopstrata.plans import quality
from shopstrata.plans.cleaning import (
    CleaningRule,
    clean_stored_table,
    add_missing_columns,
)
from shopstrata.scratch import materialize
from shopstrata.session import run_concurrently, create_local_df
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.table import Table


def run_quality_rules(
    lake: Lakehouse,
    rules: Sequence[quality.QualityRule] = quality.QUALITY_RULES,
    max_failure_rate: float = quality.MAX_FAILURE_RATE,
) -> DataFrame:
    """Check the silver tables, append the results to ``data_quality_results`` and return this run's rows."""
    silver = {
        name: lake.silver(name).read() for name in {rule.table_name for rule in rules}
    }
    return _record_run(
        lake.metadata("data_quality_results"),
        quality.check_rules(silver, rules, max_failure_rate),
    )


def check_references(
    lake: Lakehouse, foreign_keys: Sequence[quality.ForeignKey] = quality.FOREIGN_KEYS
) -> DataFrame:
    """Check the foreign keys, append the results to ``referential_integrity`` and return this run's rows."""
    names = {
        name
        for foreign_key in foreign_keys
        for name in (foreign_key.child_table, foreign_key.parent_table)
    }
    silver = {name: lake.silver(name).read() for name in names}
    return _record_run(
        lake.metadata("referential_integrity"),
        quality.check_referential_integrity(silver, foreign_keys),
    )


def quarantine_invalid_items(lake: Lakehouse) -> Table:
    """Split the silver items into ``valid_order_items`` and the quarantine table ``order_items``."""
    inputs = [
        lake.silver(name).read()
        for name in ("order_items", "orders", "products", "sellers")
    ]
    flagged_df = materialize(
        add_layer_timestamp(quality.flag_invalid_items(*inputs), "silver")
    )
    return _split_and_quarantine(
        flagged_df,
        "reasons",
        lake.silver("valid_order_items"),
        lake.quarantine("order_items"),
    )


def quarantine_damaged_reviews(lake: Lakehouse) -> Table:
    """Split the bronze reviews into ``raw_sound_reviews``, for cleaning, and the quarantine table ``order_reviews``."""
    flagged_df = quality.flag_split_reviews(lake.bronze("order_reviews").read())
    return _split_and_quarantine(
        flagged_df,
        "reason",
        lake.bronze("sound_reviews"),
        lake.quarantine("order_reviews"),
    )


def rebuild_sound_reviews(lake: Lakehouse, name: str, rule: CleaningRule) -> int:
    """Quarantine malformed bronze reviews, rebuild the silver table from the rest and return its row count."""
    flagged_df = quality.flag_split_reviews(
        add_missing_columns(lake.bronze(name).read(), rule)
    )
    lake.quarantine(name).overwrite(flagged_df.filter(F.isnotnull("reason")))
    return write_silver_table(
        lake,
        name,
        clean_stored_table(flagged_df.filter(F.isnull("reason")).drop("reason"), rule),
    )


def rebuild_valid_items(lake: Lakehouse, name: str, rule: CleaningRule) -> int:
    """Quarantine invalid items, rebuild the silver table from the rest and return its row count.

    Each item's latest row is revalidated against the silver orders, products and sellers, so an item leaves
    quarantine once it has been corrected or its parent records have arrived.
    """
    empty_df = create_local_df(
        lake.spark, [], "order_id string, product_id string, seller_id string"
    )
    parent_tables = map(lake.silver, ("orders", "products", "sellers"))
    parent_dfs = [
        table.read() if table.exists() else empty_df for table in parent_tables
    ]
    flagged_df = materialize(
        quality.flag_invalid_items(
            clean_stored_table(lake.bronze(name).read(), rule), *parent_dfs
        )
    )
    lake.quarantine(name).overwrite(
        add_layer_timestamp(flagged_df.filter(F.isnotnull("reasons")), "silver")
    )
    return write_silver_table(
        lake, name, flagged_df.filter(F.isnull("reasons")).drop("reasons")
    )


def _record_run(table: Table, results: DataFrame) -> DataFrame:
    run_id = str(uuid.uuid4())
    table.append(
        results.withColumns(
            {"checked_at": F.current_timestamp(), RUN_ID: F.lit(run_id)}
        ),
        run_id,
    )
    return table.read_batches([run_id])


def _split_and_quarantine(
    flagged_df: DataFrame, reason_col: str, valid_table: Table, quarantine_table: Table
) -> Table:
    outputs = {
        valid_table: flagged_df.filter(F.isnull(reason_col)).drop(reason_col),
        quarantine_table: flagged_df.filter(F.isnotnull(reason_col)),
    }
    run_concurrently(
        flagged_df.sparkSession, lambda table: table.overwrite(outputs[table]), outputs
    )
    return quarantine_table
