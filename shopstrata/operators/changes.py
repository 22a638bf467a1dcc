"""Change data capture between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import get_data_columns, named
from shopstrata.operators.joins import join_null_safe


def join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``old_values`` and ``new_values`` structs, null where that snapshot has no row.

    Only data columns are included. A column missing from one snapshot is null on that side.
    """
    old_df, new_df = (
        df.unionByName(other.limit(0), allowMissingColumns=True)
        for df, other in ((old_df, new_df), (new_df, old_df))
    )
    values = F.struct(
        *[named(name) for name in get_data_columns(old_df) if name not in keys]
    )
    return join_null_safe(
        old_df.select(*map(named, keys), values.alias("old_values")),
        new_df.select(*map(named, keys), values.alias("new_values")),
        keys,
        "full",
    )


def build_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one ``insert``, ``update`` or ``delete`` row per changed key, with its full old and new values.

    For updates, ``changed_columns`` lists the modified columns in schema order.
    """
    before = F.col("old_values")
    after = F.col("new_values")
    changes = join_snapshots(old_df, new_df, keys).filter(~before.eqNullSafe(after))
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in changes.schema["old_values"].dataType.names
    ]
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return changes.withColumns(
        {
            "change_type": change_type,
            "changed_columns": F.when(
                change_type == "update", F.concat_ws(",", *changed_columns)
            ),
        }
    )


def apply_changes(
    old_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rebuild the new snapshot's data columns by applying :func:`build_change_feed` output to the old snapshot."""
    unchanged = join_null_safe(
        old_df.select(*map(named, get_data_columns(old_df))),
        changes.select(*keys),
        keys,
        "anti",
    )
    upserts = changes.filter(F.col("change_type") != "delete").select(
        *keys, "new_values.*"
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)
