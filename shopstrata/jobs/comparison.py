"""Diff the tables of two environments by key to validate a release before promotion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import named, quoted
from shopstrata.operators.joins import join_null_safe, lookup_join
from shopstrata.operators.sieve import KEY_HASH, key_hash, split_by_bloom_filter
from shopstrata.plans.cleaning import RULES
from shopstrata.plans.marts import MART_KEYS
from shopstrata.scratch import materialize
from shopstrata.session import run_concurrently, create_local_df
from shopstrata.sources.lakehouse import Lakehouse

# Floating-point sums depend on row order, so doubles are compared with a tolerance relative to max(1, |a|, |b|).
TOLERANCE = 1e-9

# Key columns of each table to compare, by (layer, table name).
COMPARISON_KEYS = {("silver", name): rule.keys for name, rule in RULES.items()} | {
    ("gold", name): keys for name, keys in MART_KEYS.items()
}

REPORT_SCHEMA = (
    "table_name string, column_name string, only_in_prod long, only_in_test long, matched_rows long,"
    " changed_rows long, changed_values long, schema_difference string"
)


def compare_environments(
    prod: Lakehouse,
    test: Lakehouse,
    keys_by_table: Mapping[tuple[str, str], Sequence[str]] = COMPARISON_KEYS,
) -> DataFrame:
    """Report counts of unmatched, matched and changed rows and of changed values for each table and data column.

    Comparisons are null-safe, including on keys. ``schema_difference`` reports a table or column missing from one
    side, or a type mismatch; ``changed_values`` is null for those columns. Neither environment is modified.

    Two rows with the same key are treated as equal if their 64-bit fingerprints match. All other pairs are compared
    column by column.
    """

    def build_table_report(table_id: tuple[str, str]) -> list[tuple]:
        tables = [lake.table(*table_id) for lake in (prod, test)]
        dfs = [
            table.read() if table.exists() else prod.spark.range(0).select()
            for table in tables
        ]
        return [
            (table_id[1], *row) for row in _compare_table(*dfs, keys_by_table[table_id])
        ]

    reports = run_concurrently(prod.spark, build_table_report, keys_by_table)
    return create_local_df(
        prod.spark, [row for report in reports for row in report], REPORT_SCHEMA
    )


def _compare_table(
    prod_df: DataFrame, test_df: DataFrame, keys: Sequence[str]
) -> list[tuple]:
    prod_types, test_types = (
        {name: dtype for name, dtype in df.dtypes if not name.startswith("_")}
        for df in (prod_df, test_df)
    )
    comparable_cols = [
        name for name in prod_types if prod_types[name] == test_types.get(name)
    ]
    if set(keys) <= set(comparable_cols):
        totals = _count_differences(
            *[df.select(*map(named, comparable_cols)) for df in (prod_df, test_df)],
            keys,
        )
        row_counts, changes_by_column = totals[:4], dict(
            zip(comparable_cols, totals[4:], strict=True)
        )
    else:
        row_counts, changes_by_column = (prod_df.count(), test_df.count(), 0, 0), {}

    def describe_schema_diff(name: str) -> str | None:
        type_labels = [
            types.get(name, "no column" if types else "no table")
            for types in (prod_types, test_types)
        ]
        return (
            None
            if name in comparable_cols
            else "{} in prod, {} in test".format(*type_labels)
        )

    return [
        (name, *row_counts, changes_by_column.get(name), describe_schema_diff(name))
        for name in prod_types | test_types
    ]


def _count_differences(
    prod_df: DataFrame, test_df: DataFrame, keys: Sequence[str]
) -> list[int]:
    """Return the prod-only, test-only, matched and changed row counts, then the changed value count per column."""
    summary_df = materialize(_compare_fingerprints(prod_df, test_df, keys))
    unresolved_hashes_df = summary_df.select(KEY_HASH).dropna()

    def filter_unresolved(df: DataFrame) -> DataFrame:
        candidates_df, _ = split_by_bloom_filter(df, keys, unresolved_hashes_df)
        return lookup_join(
            candidates_df.select("*", key_hash(keys)),
            unresolved_hashes_df,
            KEY_HASH,
            "semi",
        ).drop(KEY_HASH)

    totals = list(
        _compare_values(filter_unresolved(prod_df), filter_unresolved(test_df), keys)
    )
    for index, count in enumerate(
        summary_df.filter(F.isnull(KEY_HASH)).drop(KEY_HASH).first() or ()
    ):
        totals[index] += count
    return totals


def _compare_fingerprints(
    prod_df: DataFrame, test_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return key hashes needing a full comparison, plus a null-hash row counting the other unmatched and equal rows."""
    # xxhash64 skips nulls, so hash a null indicator for each column too. This does not cover nulls in nested types.
    fingerprint = F.xxhash64(
        *[
            expr
            for name in prod_df.columns
            for expr in (named(name), named(name).isNull())
        ]
    )
    is_flat = not any("<" in dtype for _, dtype in prod_df.dtypes)
    prod_hashes_df, test_hashes_df = (
        df.select(
            fingerprint.alias("content"),
            key_hash(keys),
            F.lit(in_prod).alias("in_prod"),
        )
        for df, in_prod in ((prod_df, True), (test_df, False))
    )
    # Keys are nearly unique on each side, so partial aggregation before the shuffle would only widen the rows.
    hash_stats_df = (
        prod_hashes_df.union(test_hashes_df)
        .repartition(KEY_HASH)
        .groupBy(KEY_HASH)
        .agg(
            F.expr("count_if(in_prod) AS prod_rows"),
            F.expr("count_if(NOT in_prod) AS test_rows"),
            F.expr(
                f"{is_flat} AND count(*) = 2 AND min(content) = max(content) AS is_equal_pair"
            ),
        )
    )
    unresolved_hash = F.when(
        F.expr("prod_rows > 0 AND test_rows > 0 AND NOT is_equal_pair"), F.col(KEY_HASH)
    )
    return hash_stats_df.groupBy(unresolved_hash.alias(KEY_HASH)).agg(
        F.expr("sum(IF(test_rows = 0, prod_rows, 0)) AS only_in_prod"),
        F.expr("sum(IF(prod_rows = 0, test_rows, 0)) AS only_in_test"),
        F.expr("sum(least(prod_rows, test_rows)) AS matched_rows"),
    )


def _compare_values(
    prod_df: DataFrame, test_df: DataFrame, keys: Sequence[str]
) -> Sequence[int]:
    mismatch_exprs = [
        "false" if name in keys else _build_mismatch_sql(name, dtype)
        for name, dtype in prod_df.dtypes
    ]
    value_struct = F.struct(
        F.lit(True).alias("_found"),
        *[named(name) for name in prod_df.columns if name not in keys],
    )
    key_cols = list(map(named, keys))
    dfs = prod_df.select(*key_cols, value_struct.alias("_prod")), test_df.select(
        *key_cols, value_struct.alias("_test")
    )
    matched_expr = "_prod IS NOT NULL AND _test IS NOT NULL"
    changed_exprs = [
        f"{matched_expr} AND ({expr})"
        for expr in (" OR ".join(mismatch_exprs), *mismatch_exprs)
    ]
    count_exprs = [
        f"count_if({expr})"
        for expr in ("_test IS NULL", "_prod IS NULL", matched_expr, *changed_exprs)
    ]
    return join_null_safe(*dfs, keys, "full").selectExpr(*count_exprs).first()


def _build_mismatch_sql(name: str, data_type: str) -> str:
    prod_col = f"_prod.{quoted(name)}"
    test_col = f"_test.{quoted(name)}"
    if data_type != "double":
        return f"NOT {prod_col} <=> {test_col}"
    return f"NOT ({prod_col} <=> {test_col} OR (abs({prod_col} - {test_col}) / greatest(1, abs({prod_col}), abs({test_col})) <= {TOLERANCE}) IS TRUE)"
