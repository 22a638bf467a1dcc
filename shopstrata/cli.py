"""Command-line interface with one subcommand per job, for scheduled or manual runs against an environment.

Exit code 1: the command completed, but a dataset failed to load, a rule failed or the environments differ.
Exit code 2: the command could not complete, for example because a required file or table is missing.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from shopstrata import config
from shopstrata.jobs import (
    comparison,
    exploration,
    gold,
    merge,
    monitoring,
    predictions,
    quality,
    sales_mart,
    silver,
)
from shopstrata.jobs.refresh import refresh
from shopstrata.plans.cleaning import RULES
from shopstrata.scratch import materialize, temporary_scratch
from shopstrata.session import build_session
from shopstrata.sources.audit import FAILED, LoadOutcome
from shopstrata.sources.catalog import register_views
from shopstrata.sources.lakehouse import DEFAULT_ENVIRONMENT, LAYERS, Lakehouse
from shopstrata.sources.manifest import ManifestError, read_manifest
from shopstrata.sources.table import TableNotReady
from shopstrata.streaming import marts as mart_streams
from shopstrata.streaming import silver as silver_streams
from shopstrata.streaming.ingest import FILES_PER_BATCH, LoadOptions, ingest_manifest

Arguments = argparse.Namespace

# Errors with self-explanatory messages, reported without a traceback that would obscure them.
EXPECTED_ERRORS = (
    ManifestError,
    config.RulesError,
    TableNotReady,
    silver.UnparseableValuesError,
    FileNotFoundError,
    FileExistsError,
)

STREAMS = {
    **{name: partial(silver_streams.stream_into_silver, name=name) for name in RULES},
    **{
        f"{name}_history": partial(silver_streams.stream_into_history, name=name)
        for name in merge.TRACKED_COLUMNS
    },
    "geolocation_points": silver_streams.stream_new_points,
    "order_status_changes": silver_streams.stream_status_changes,
    "live_payment_behavior": mart_streams.stream_payment_mart,
    "live_seller_performance": mart_streams.stream_seller_mart,
    "review_windows": mart_streams.stream_review_windows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(f"shopstrata {arguments.command}")
    try:
        with temporary_scratch(spark):
            return (
                arguments.run(
                    Lakehouse(spark, arguments.root, arguments.env), arguments
                )
                or 0
            )
    except EXPECTED_ERRORS as error:
        print(f"shopstrata: {error}", file=sys.stderr)
        return 2


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(prog="shopstrata", description=__doc__)
    parser.add_argument(
        "--root",
        required=True,
        help="the folder that holds the tables of all environments",
    )
    parser.add_argument(
        "--env",
        default=DEFAULT_ENVIRONMENT,
        help="the environment (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable[[Lakehouse, Arguments], int | None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    refresh_parser = add_command("refresh", _run_refresh)
    ingest_parser = add_command("ingest", _run_ingest)
    silver_parser = add_command("silver", _run_silver)
    gold_parser = add_command("gold", _run_gold)
    for subparser in (
        refresh_parser,
        ingest_parser,
        add_command("profile", _run_profile),
        add_command("monitor", _run_monitor),
    ):
        subparser.add_argument(
            "--manifest", required=True, help="the JSON file that lists the datasets"
        )
    for subparser in (refresh_parser, ingest_parser):
        subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        subparser.add_argument(
            "--quarantine-malformed",
            action="store_true",
            help="set short and long records aside",
        )
    refresh_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="keep all kinds of bad rows out of silver and gold",
    )
    for subparser in (refresh_parser, silver_parser):
        subparser.add_argument("--rules", help="a JSON file of further cleaning rules")
    silver_parser.add_argument(
        "tables", nargs="*", help="default: all that have a rule"
    )
    silver_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a table that holds unreadable values",
    )
    for subparser in (refresh_parser, gold_parser):
        subparser.add_argument(
            "--build",
            nargs="+",
            default=["marts"],
            choices=[*gold.GOLD_GROUPS, *gold.GOLD_TABLES],
            metavar="NAME",
            help=f"gold tables, or the groups {', '.join(gold.GOLD_GROUPS)} (default: marts)",
        )

    add_command("update-sales", _run_update_sales)
    add_command("stream", _run_stream).add_argument("table", choices=STREAMS)
    add_command("history", _run_history).add_argument(
        "table", choices=merge.TRACKED_COLUMNS
    )
    changes_parser = add_command("changes", _run_changes)
    changes_parser.add_argument("table", choices=RULES)
    changes_parser.add_argument(
        "--since",
        required=True,
        type=_parse_timestamp,
        help="an ISO date or time, UTC unless it has a zone",
    )
    add_command("normalize", _run_normalize)
    add_command("check", _run_check).add_argument(
        "--rules", help="a JSON file of further acceptance rules"
    )
    add_command("quarantine", _run_quarantine)
    add_command("compare", _run_compare).add_argument(
        "--prod", default="prod", help="the environment to compare with"
    )
    add_command("train", _run_train)
    add_command("score", _score)
    adopt_parser = add_command("adopt", _run_adopt)
    adopt_parser.add_argument("table", help="a bronze table, such as raw_orders")
    adopt_parser.add_argument("path")
    add_command("register", _run_register)
    show_parser = add_command("show", _run_show)
    show_parser.add_argument("layer", choices=LAYERS)
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--rows", type=int, default=20)
    return parser


def _run_refresh(lake: Lakehouse, arguments: Arguments) -> int:
    """Run the nightly job: ingest new files, then rebuild silver and gold."""
    rules = config.read_cleaning_rules(lake.spark, arguments.rules)
    options = _build_load_options(arguments)
    tables = _select_gold_tables(arguments)
    return _report_loads(
        refresh(lake, arguments.manifest, options, rules, tables, arguments.quarantine)
    )


def _run_ingest(lake: Lakehouse, arguments: Arguments) -> int:
    """Load the files that have landed since the last run into bronze."""
    return _report_loads(
        ingest_manifest(lake, arguments.manifest, _build_load_options(arguments))
    )


def _run_silver(lake: Lakehouse, arguments: Arguments) -> None:
    """Rebuild silver tables from bronze."""
    rules = config.read_cleaning_rules(lake.spark, arguments.rules)
    if unknown_tables := [name for name in arguments.tables if name not in rules]:
        raise config.RulesError(
            f"No cleaning rule for {', '.join(unknown_tables)}; there are rules for {', '.join(rules)}."
        )
    silver.build_silver(lake, arguments.tables or None, rules, arguments.strict)


def _run_gold(lake: Lakehouse, arguments: Arguments) -> None:
    """Rebuild gold tables from silver."""
    gold.build_gold(lake, _select_gold_tables(arguments))


def _run_profile(lake: Lakehouse, arguments: Arguments) -> None:
    """Profile landing zone files (types, samples, duplicates and nulls) without ingesting them."""
    manifest = read_manifest(lake.spark, arguments.manifest)
    for title, report_df in exploration.profile_landing_zone(
        lake.spark, manifest
    ).items():
        _print_report(title, report_df)


def _run_monitor(lake: Lakehouse, arguments: Arguments) -> None:
    """Rebuild the metadata tables for schema versions, outages, volumes, late-arriving records and keys."""
    monitoring.record_schema_versions(
        lake, read_manifest(lake.spark, arguments.manifest)
    )
    print("schema_versions", *monitoring.monitor_loads(lake), sep="\n")


def _run_update_sales(lake: Lakehouse, _: Arguments) -> None:
    """Incrementally refresh the sales mart, rewriting only the dates affected by new bronze rows."""
    sales_mart.refresh_sales_mart(lake)


def _run_stream(lake: Lakehouse, arguments: Arguments) -> None:
    """Incrementally update one table from the bronze rows ingested since its last run."""
    STREAMS[arguments.table](lake)


def _run_history(lake: Lakehouse, arguments: Arguments) -> None:
    """Rebuild an SCD Type 2 history table from all bronze loads."""
    merge.rebuild_history(lake, arguments.table)


def _run_changes(lake: Lakehouse, arguments: Arguments) -> None:
    """Capture and store the changes to a silver table since a given timestamp."""
    merge.capture_changes(lake, arguments.table, arguments.since)


def _run_normalize(lake: Lakehouse, _: Arguments) -> None:
    """Write normalized customer addresses, and order items with locale-specific formats parsed."""
    silver.build_normalized(lake)


def _run_check(lake: Lakehouse, arguments: Arguments) -> int:
    """Check silver against the acceptance rules and count orphaned foreign keys."""
    results_df = quality.run_quality_rules(
        lake, *config.read_quality_rules(lake.spark, arguments.rules)
    )
    _print_report("acceptance rules", results_df)
    _print_report("foreign keys", quality.check_references(lake))
    return 0 if results_df.filter("NOT accepted").isEmpty() else 1


def _run_quarantine(lake: Lakehouse, _: Arguments) -> None:
    """Quarantine invalid order items and corrupt reviews with their rejection reasons."""
    _print_report(
        "order_items",
        quality.quarantine_invalid_items(lake).read().groupBy("reasons").count(),
    )
    _print_report(
        "order_reviews",
        quality.quarantine_damaged_reviews(lake).read().groupBy("reason").count(),
    )


def _run_compare(lake: Lakehouse, arguments: Arguments) -> int:
    """Print how the silver tables and marts differ from those in production."""
    report_df = comparison.compare_environments(
        Lakehouse(lake.spark, lake.root, arguments.prod), lake
    )
    diff_df = report_df.filter(
        "only_in_prod + only_in_test + changed_values > 0 OR schema_difference IS NOT NULL"
    )
    _print_report("differences", diff_df)
    return 0 if diff_df.isEmpty() else 1


def _run_train(lake: Lakehouse, _: Arguments) -> None:
    """Train and save the delivery and review models."""
    predictions.train_models(lake)


def _score(lake: Lakehouse, _: Arguments) -> None:
    """Score the open orders and the unrated reviews with the saved models."""
    predictions.score_open_orders(lake)
    predictions.score_unrated_reviews(lake)


def _run_adopt(lake: Lakehouse, arguments: Arguments) -> None:
    """Initialize a bronze table from existing Parquet data without copying it."""
    lake.table("bronze", arguments.table).adopt(arguments.path)


def _run_register(lake: Lakehouse, _: Arguments) -> None:
    """Register every table as a SQL view named <env>_<layer>.<table>."""
    print(*register_views(lake), sep="\n")


def _run_show(lake: Lakehouse, arguments: Arguments) -> None:
    """List the tables in a layer, or preview rows from one table."""
    if arguments.table:
        lake.table(arguments.layer, arguments.table).read().show(
            arguments.rows, truncate=40
        )
    else:
        print(*lake.table_names(arguments.layer), sep="\n")


def _build_load_options(arguments: Arguments) -> LoadOptions:
    return LoadOptions(
        files_per_batch=arguments.files_per_batch,
        quarantine_malformed=arguments.quarantine_malformed,
    )


def _select_gold_tables(arguments: Arguments) -> list[gold.GoldTable]:
    return [
        table
        for group, tables in gold.GOLD_GROUPS.items()
        for table in tables
        if group in arguments.build or table.name in arguments.build
    ]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _report_loads(outcomes: Sequence[LoadOutcome]) -> int:
    for outcome in outcomes:
        print(
            f"{outcome.table_name:<24}{outcome.status:<8}{outcome.records_inserted:>14,}  {outcome.error_message}"
        )
    return 1 if any(outcome.status == FAILED for outcome in outcomes) else 0


def _print_report(title: str, report_df: DataFrame) -> None:
    """Print all rows of a report. Reports have one row per table, column or rule, regardless of data volume."""
    print(title)
    materialized_df = materialize(report_df)
    materialized_df.orderBy(materialized_df.columns).show(
        materialized_df.count(), truncate=False
    )
