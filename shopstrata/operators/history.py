"""Type 2 slowly changing dimensions (SCD2): one row per period in which a key's tracked columns are unchanged.

The input is deduplicated to one row per key and load, so each window partition is bounded by the number of
loads, regardless of how many bronze rows the key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.columns import LANDED_AT
from shopstrata.operators.dedup import deduplicate_per_load

EFFECTIVE_START = "effective_start_date"
EFFECTIVE_END = "effective_end_date"
IS_CURRENT = "is_current"
VERSION = "version_number"


def build_scd2_history(
    df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD2 history of each non-null key from typed bronze rows.

    A version starts at the key's first load and at each load whose tracked values differ from the previous
    load. Its end is exclusive and equals the start of the next version.
    """
    return _build_versions(
        _candidate_versions(df, key, tracked_cols), key, tracked_cols
    ).drop("is_new")


def extend_scd2_history(
    current: DataFrame, batch: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Apply ``batch`` to the ``current`` versions, closing superseded versions and adding new ones.

    ``is_new`` flags the added versions. Loads must arrive in chronological order: those at or before the start of
    the current version are treated as already applied, so replaying a batch is idempotent.
    """
    candidates = current.select(
        key, *tracked_cols, EFFECTIVE_START, VERSION
    ).unionByName(_candidate_versions(batch, key, tracked_cols))
    is_stored = F.col(VERSION).isNotNull()
    stored_start = F.max(F.when(is_stored, F.col(EFFECTIVE_START))).over(
        Window.partitionBy(key)
    )
    should_keep = (
        is_stored | stored_start.isNull() | (F.col(EFFECTIVE_START) > stored_start)
    )
    return _build_versions(
        candidates.withColumn("_counts", should_keep).filter("_counts"),
        key,
        tracked_cols,
    )


def _candidate_versions(
    df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    return deduplicate_per_load(df, key).select(
        key,
        *tracked_cols,
        F.col(LANDED_AT).alias(EFFECTIVE_START),
        F.lit(None).cast("int").alias(VERSION),
    )


def _build_versions(
    candidates: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(EFFECTIVE_START)
    values = F.struct(*tracked_cols)
    changes = candidates.withColumn(
        "_differs", ~values.eqNullSafe(F.lag(values).over(window))
    ).filter("_differs")
    first_version = F.coalesce(F.first(VERSION).over(window), F.lit(1))
    effective_end = F.lead(EFFECTIVE_START).over(window)
    return changes.select(
        key,
        (first_version + F.row_number().over(window) - 1).alias(VERSION),
        *tracked_cols,
        EFFECTIVE_START,
        effective_end.alias(EFFECTIVE_END),
        effective_end.isNull().alias(IS_CURRENT),
        F.isnull(VERSION).alias("is_new"),
    )
