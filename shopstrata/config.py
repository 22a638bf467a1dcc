"""Load cleaning and data quality rules from JSON files, so adding a table or check requires no code changes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shopstrata.plans.cleaning import RULES, CleaningRule
from shopstrata.plans.quality import MAX_FAILURE_RATE, QUALITY_RULES, QualityRule
from shopstrata.sources import files


class RulesError(ValueError):
    """Raised when a rules file is missing or invalid."""


def read_cleaning_rules(
    spark: SparkSession, path: str | None
) -> dict[str, CleaningRule]:
    """Return cleaning rules keyed by table name. Rules in the file extend or override the built-in rules."""
    with _open_rules_file(spark, path) as config:
        return RULES | {name: CleaningRule(**entry) for name, entry in config.items()}


def read_quality_rules(
    spark: SparkSession, path: str | None
) -> tuple[list[QualityRule], float]:
    """Return the built-in quality rules merged with those in the file, and the maximum failure rate per rule.

    A rule in the file overrides the built-in rule with the same table and rule name.
    """
    with _open_rules_file(spark, path) as config:
        rules = [
            *QUALITY_RULES,
            *(QualityRule(**entry) for entry in config.get("rules", [])),
        ]
        rules_by_key = {(rule.table_name, rule.rule_name): rule for rule in rules}
        return list(rules_by_key.values()), float(
            config.get("max_failed_share", MAX_FAILURE_RATE)
        )


@contextmanager
def _open_rules_file(spark: SparkSession, path: str | None) -> Iterator[dict]:
    try:
        yield files.read_json(spark, path) if path else {}
    except (OSError, ValueError, TypeError, AttributeError) as error:
        raise RulesError(f"Cannot read the rules {path}: {error!r}") from error
