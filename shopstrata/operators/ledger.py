"""Incremental counts and sums that support retractions without rescanning unchanged rows.

New rows become signed entries that retract each key's previous contribution and add its current one.
Adding and subtracting doubles would accumulate rounding error and could never retract a ``NaN``. Amounts are
therefore stored as whole cents, which sum exactly, and any other amount gets its own entry with a row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.operators.joins import union_all

SIGN = "_sign"

_MAX_AMOUNT_FOR_CENTS = 1e9


def build_signed_changelog(
    previous_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's latest row in ``previous_df`` with sign -1, and its latest row overall with sign 1."""
    signed_dfs = [
        previous_df.withColumn(SIGN, F.explode(F.lit([-1, 1]))),
        batch_df.withColumn(SIGN, F.lit(1)),
    ]
    return deduplicate_by_key(union_all(signed_dfs), [*keys, SIGN])


def entries(
    changelog: DataFrame, group_cols: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate a signed changelog into net ledger entries per group, omitting entries that net to zero."""
    df = changelog.select(
        *group_cols, SIGN, *[amount.alias(name) for name, amount in amounts.items()]
    )
    non_cent_cols, totals = [], {"row_count": SIGN}
    for name in amounts:
        fits_in_cents = f"rint({name} * 100) / 100 = {name} AND abs({name}) < {_MAX_AMOUNT_FOR_CENTS}"
        non_cent_cols.append(F.expr(f"IF({fits_in_cents}, NULL, {name}) AS {name}_odd"))
        totals[f"{name}_count"] = f"IF({name} IS NULL, 0, {SIGN})"
        totals[f"{name}_cents"] = f"IF({fits_in_cents}, rint({name} * 100) * {SIGN}, 0)"
    sums = [F.expr(f"sum({term}) AS {name}") for name, term in totals.items()]
    return (
        df.groupBy(*group_cols, *non_cent_cols)
        .agg(*sums)
        .filter(" OR ".join(f"{name} != 0" for name in totals))
    )


def aggregate_balances(
    entries_df: DataFrame, group_cols: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and each amount's ``_count`` and ``_sum`` for every group that still has rows.

    As in SQL, an amount's count and sum ignore nulls, and the sum is null if there are no non-null values.
    """
    totals = [
        "row_count",
        *(f"{name}_{suffix}" for name in amount_cols for suffix in ("count", "cents")),
    ]
    grouped_entries = entries_df.groupBy(
        *group_cols, *[f"{name}_odd" for name in amount_cols]
    )
    net_entries = grouped_entries.agg(
        *[F.sum(name).alias(name) for name in totals]
    ).filter("row_count != 0")
    measures = ["sum(row_count) AS row_count"]
    for name in amount_cols:
        total = f"sum({name}_cents) / 100 + zeroifnull(sum({name}_odd * row_count))"
        measures += [
            f"sum({name}_count) AS {name}_count",
            f"IF(sum({name}_count) > 0, {total}, NULL) AS {name}_sum",
        ]
    return net_entries.groupBy(*group_cols).agg(*map(F.expr, measures))
