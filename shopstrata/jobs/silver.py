"""Full rebuilds of silver tables from bronze."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row

from shopstrata.columns import DAY, INGESTED_AT, add_layer_timestamp
from shopstrata.operators.casting import unreadable_values
from shopstrata.plans.cleaning import (
    RULES,
    CleaningRule,
    clean_stored_table,
    add_missing_columns,
)
from shopstrata.plans.normalization import (
    normalize_customer_addresses,
    normalize_item_formats,
)
from shopstrata.session import run_concurrently, create_local_df
from shopstrata.sources.audit import FAILED, SUCCESS
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.partitions import partition_by_day

STRICT_REPORT_SCHEMA = (
    "table_name string, column_name string, target_type string,"
    " unreadable_values long, smallest_unreadable string, table_status string"
)


class UnparseableValuesError(ValueError):
    """Raised in strict mode when a table contains values that cannot be cast to their target types."""


def build_silver(
    lake: Lakehouse,
    names: Iterable[str] | None = None,
    rules: Mapping[str, CleaningRule] = RULES,
    strict: bool = False,
) -> None:
    """Overwrite the named silver tables, or all that have a rule, with their cleaned bronze rows.

    With ``strict``, tables with unparseable values are left unchanged and listed in an error, which
    is raised after the other tables are written.
    """
    names = list(rules if names is None else names)
    if not strict:
        run_concurrently(
            lake.spark, lambda name: rebuild_table(lake, name, rules[name]), names
        )
    elif (
        failures := build_silver_strictly(lake, names, rules)
        .filter("unreadable_values > 0")
        .collect()
    ):
        details = ", ".join(
            f"{row.table_name}.{row.column_name} ({row.smallest_unreadable!r})"
            for row in failures
        )
        raise UnparseableValuesError(f"Unreadable values in {details}")


def build_silver_strictly(
    lake: Lakehouse, names: Iterable[str], rules: Mapping[str, CleaningRule] = RULES
) -> DataFrame:
    """Overwrite the silver tables whose bronze values all parse, and return a report with one row per cast column.

    Validation runs as a separate scan, because a cast failure during the write would report only one value.
    """

    def validate_and_write(name: str) -> list[tuple]:
        raw_df = add_missing_columns(lake.bronze(name).read(), rules[name])
        rule = rules[name]
        cast_results: list[Row] = (
            unreadable_values(raw_df, rule.types).collect() if rule.types else []
        )
        has_failures = any(result.unreadable_values for result in cast_results)
        if not has_failures:
            write_silver_table(lake, name, clean_stored_table(raw_df, rule))
        return [
            (name, *result, FAILED if has_failures else SUCCESS)
            for result in cast_results
        ]

    reports = run_concurrently(lake.spark, validate_and_write, names)
    return create_local_df(
        lake.spark, [row for report in reports for row in report], STRICT_REPORT_SCHEMA
    )


def build_normalized(lake: Lakehouse) -> None:
    """Overwrite ``customer_addresses`` (normalized spelling) and ``recovered_items`` (locale formats parsed)."""
    tables = {
        "customer_addresses": normalize_customer_addresses(
            lake.silver("customers").read()
        ),
        "recovered_items": normalize_item_formats(lake.bronze("order_items").read()),
    }
    run_concurrently(
        lake.spark,
        lambda name: lake.silver(name).overwrite(
            add_layer_timestamp(tables[name], "silver")
        ),
        tables,
    )


def write_silver_table(lake: Lakehouse, name: str, cleaned_df: DataFrame) -> int:
    """Overwrite a silver table and return its row count, preserving any day partitioning from earlier merges."""
    table = lake.silver(name)
    silver_df = add_layer_timestamp(cleaned_df, "silver")
    if table.is_stored_by(DAY):
        return table.overwrite(partition_by_day(silver_df, INGESTED_AT), DAY)
    return table.overwrite(silver_df)


def rebuild_table(lake: Lakehouse, name: str, rule: CleaningRule) -> int:
    """Overwrite one silver table with its cleaned bronze rows and return the row count."""
    return write_silver_table(
        lake, name, clean_stored_table(lake.bronze(name).read(), rule)
    )
