"""The nightly job: load new files, rebuild silver, rebuild the marts."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from shopstrata.jobs import quality
from shopstrata.jobs.gold import MARTS, GoldTable, group_by_build_stage
from shopstrata.jobs.run_history import recorded
from shopstrata.jobs.silver import rebuild_table
from shopstrata.plans.cleaning import RULES, CleaningRule
from shopstrata.session import run_concurrently
from shopstrata.sources.audit import LoadOutcome
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import Manifest
from shopstrata.streaming.ingest import LoadOptions, ingest_manifest

logger = logging.getLogger(__name__)

# Silver builders used when quarantine is enabled. They run last, as validation depends on the other silver tables.
_QUARANTINE_BUILDERS = {
    "order_reviews": quality.rebuild_sound_reviews,
    "order_items": quality.rebuild_valid_items,
}


def refresh(
    lake: Lakehouse,
    manifest: Manifest | str,
    options: LoadOptions | None = None,
    rules: Mapping[str, CleaningRule] = RULES,
    gold_tables: Iterable[GoldTable] = MARTS,
    quarantine: bool = False,
) -> list[LoadOutcome]:
    """Refresh bronze, silver and gold, in that order, and return each dataset's load outcome.

    A dataset that fails to load keeps its existing rows and does not stop the refresh. Each layer reads the
    previous layer's persisted tables and is idempotent, so an interrupted job can simply be rerun.
    The metadata table ``pipeline_runs`` gets one row per table. With ``quarantine``, malformed records, corrupt
    reviews and invalid items are quarantined and excluded from silver and gold.
    """
    options = options or LoadOptions()
    quarantine_builders = _QUARANTINE_BUILDERS if quarantine else {}
    options = replace(
        options, quarantine_malformed=quarantine or options.quarantine_malformed
    )
    with recorded(lake, options.run_id, "bronze") as history:
        outcomes = ingest_manifest(lake, manifest, options)
        run_concurrently(lake.spark, history.note_load, outcomes)
    with recorded(lake, options.run_id, "silver") as history:
        loaded_names = [name for name in rules if lake.bronze(name).exists()]
        builders = {
            name: partial(
                quarantine_builders.get(name, rebuild_table), lake, name, rules[name]
            )
            for name in loaded_names
        }
        for uses_quarantine in (False, True):
            names = [
                name
                for name in loaded_names
                if (name in quarantine_builders) == uses_quarantine
            ]
            run_concurrently(
                lake.spark, lambda name: history.overwrite(name, builders[name]), names
            )
    with recorded(lake, options.run_id, "gold") as history:
        for stage in group_by_build_stage(_get_buildable_tables(lake, gold_tables)):
            run_concurrently(
                lake.spark,
                lambda table: history.overwrite(table.name, partial(table.write, lake)),
                stage,
            )
    return outcomes


def _get_buildable_tables(
    lake: Lakehouse, tables: Iterable[GoldTable]
) -> list[GoldTable]:
    """Return the gold tables to build, skipping any that depend on a dataset that has never been loaded."""
    buildable = {}
    for table in sorted(tables, key=lambda table: bool(table.gold)):
        missing = [
            name
            for name, source in table.inputs(lake).items()
            if name not in buildable and not source.exists()
        ]
        if missing:
            logger.warning(
                "Skipping %s, since there is no %s yet.",
                table.name,
                " or ".join(missing),
            )
        else:
            buildable[table.name] = table
    return list(buildable.values())
