"""Joins and unions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.columns import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key. Null keys never match.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits skewed partitions
    across tasks. Skew handling only applies when both sides come directly from a shuffle, but a table that was
    just deduplicated or aggregated by the join key would not be shuffled again. Wrapping the join key in an
    expression forces that shuffle, which includes only the columns that are used.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = _join_key_aliases(keys)
    aliased_df = lookup_df.withColumns(
        {aliases[key]: F.when(named(key).isNotNull(), named(key)) for key in keys}
    )
    condition = [named(key) == F.col(aliases[key]) for key in keys]
    return df.join(aliased_df.drop(*keys), condition, how).drop(*aliases.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, returning each key column once."""
    aliases = _join_key_aliases(keys)
    condition = [named(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(named(key), alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Join each event to its key's latest version at or before the event time, falling back to the earliest version.

    ``versions`` must have one row per key and ``version_time``. Events with a null time or no versions are
    dropped. Versions are bucketed by the months in which they were effective, so an event is compared only
    with the versions in its own month, regardless of the length of the key's history.
    """
    version_window = Window.partitionBy(key).orderBy(version_time)
    periods = versions.withColumns(
        {
            "_is_earliest": F.row_number().over(version_window) == 1,
            "_replaced_at": F.lead(version_time).over(version_window),
        }
    )
    months = F.sequence(
        F.trunc(version_time, "month"),
        F.trunc(F.coalesce("_replaced_at", version_time), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    bucketed_versions = periods.withColumn("_filed_under", F.explode(months))

    bounds = versions.groupBy(key).agg(
        F.min(version_time).alias("_first"), F.max(version_time).alias("_last")
    )
    clamped_time = F.least(F.greatest(event_time, "_first"), "_last")
    bucketed_events = lookup_join(
        events.filter(F.col(event_time).isNotNull()), bounds, key
    ).withColumn("_filed_under", F.trunc(clamped_time, "month"))

    has_started = F.col("_is_earliest") | (F.col(version_time) <= F.col(event_time))
    not_expired = F.col("_replaced_at").isNull() | (
        F.col(event_time) < F.col("_replaced_at")
    )
    matched = lookup_join(
        bucketed_events, bucketed_versions, [key, "_filed_under"]
    ).filter(has_started & not_expired)
    return matched.drop(
        "_first", "_last", "_filed_under", "_is_earliest", "_replaced_at"
    )


def _join_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_partner_key_{position}" for position, key in enumerate(keys)}
