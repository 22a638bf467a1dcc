"""Data profiling for string-typed tables: inferred types, row counts, samples, duplicates and nulls.

Each profiler takes tables keyed by name and returns one small DataFrame covering all of them.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.columns import get_data_columns, named, quoted
from shopstrata.functions.measures import percent
from shopstrata.operators.joins import union_all
from shopstrata.operators.sketches import distinct_sketch
from shopstrata.session import run_concurrently, create_local_df

Tables = Mapping[str, DataFrame]

# Bit flags for the types that can be inferred from strings, ordered from narrowest to widest.
_TYPE_BITS = {
    "int": 1,
    "bigint": 2,
    "double": 4,
    "date": 8,
    "timestamp": 16,
    "boolean": 32,
}

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
_DATE_OR_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?\z"
)
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"

# Identifies the source column after all tables are unpivoted and unioned.
_COLUMN_KEYS = ["table_number", "position"]


def profile_row_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the records in each table."""
    return _profile_each_table(
        spark, tables, lambda df: df.groupBy().count(), "total_records long"
    )


def profile_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Infer each column's narrowest type (falling back to ``string``) and count its nulls in one scan.

    Unlike the CSV reader's ``inferSchema``, this works across files with different headers, and the type
    does not depend on the order of the records.
    """
    return _summarize_columns(spark, tables, _inferred_type_sql)


def profile_schema(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each column's inferred type and its table's record count."""
    return profile_columns(spark, tables).drop("null_count", "null_percent")


def profile_nulls(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    return (
        _summarize_columns(spark, tables, lambda _: "'string'")
        .filter("null_count > 0")
        .drop("inferred_type")
    )


def with_inferred_types(tables: Tables, profile_df: DataFrame) -> dict[str, DataFrame]:
    """Select each table's data columns, cast to the types in ``profile_df``, the output of :func:`profile_columns`."""
    profile_rows = profile_df.select(
        "table_name", "column_name", "inferred_type"
    ).collect()
    types = {(table, column): data_type for table, column, data_type in profile_rows}
    return {
        table: df.select(
            [
                named(column).cast(types[table, column])
                for column in get_data_columns(df)
            ]
        )
        for table, df in tables.items()
    }


def profile_duplicates(
    spark: SparkSession, tables: Tables, profile_df: DataFrame | None = None
) -> DataFrame:
    """Count total, distinct and duplicate records. Values are compared by inferred type, so 1.5 equals 1.50.

    Pass the materialized result of :func:`profile_columns` as ``profile_df`` to save a scan.
    """

    def count_duplicates(df: DataFrame) -> DataFrame:
        fields = [f"field_{position}" for position in range(len(df.columns))]
        counts = df.toDF(*fields).groupBy(fields).count()
        total = "zeroifnull(sum(count))"
        distinct = "count_if(count > 0)"
        return counts.selectExpr(total, distinct, f"{total} - {distinct}")

    typed = with_inferred_types(
        tables, profile_columns(spark, tables) if profile_df is None else profile_df
    )
    return _profile_each_table(
        spark,
        typed,
        count_duplicates,
        "total_records long, distinct_records long, duplicate_records long",
    )


def preview_tables(
    spark: SparkSession, tables: Mapping[str, Iterable[DataFrame]], limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` arbitrary records per table as JSON, reading as few of its DataFrames as possible."""

    def sample_table(name: str) -> list[tuple]:
        records, parts = [], iter(tables[name])
        while len(records) < limit and (part := next(parts, None)) is not None:
            records += part.select(F.to_json(F.struct("*"))).take(limit - len(records))
        return [
            (name, number, record) for number, [record] in enumerate(records, start=1)
        ]

    rows = [
        row
        for samples in run_concurrently(spark, sample_table, tables)
        for row in samples
    ]
    return create_local_df(
        spark, rows, "table_name string, preview_number int, record_json string"
    )


def profile_cardinality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact null counts, max lengths and approximate distinct counts in one scan without shuffling values."""

    def summarize_column(name: str) -> Column:
        value = named(name)
        estimate = F.hll_sketch_estimate(distinct_sketch(value))
        return F.struct(
            F.lit(name),
            F.count("*"),
            F.count_if(value.isNull()),
            F.max(F.length(value)),
            estimate,
        )

    def summarize_table(df: DataFrame) -> DataFrame:
        return df.agg(
            F.array(*map(summarize_column, get_data_columns(df))).alias("columns")
        ).select(F.inline("columns"))

    schema = "column_name string, row_count long, null_count long, longest_value int, approx_distinct long"
    return _profile_each_table(spark, tables, summarize_table, schema)


def profile_stored_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the position, stored type, null count and exact distinct count of each data column."""

    def count_values(unpivoted_df: DataFrame) -> DataFrame:
        value_counts = unpivoted_df.groupBy(*_COLUMN_KEYS, "value").count()
        return value_counts.groupBy(_COLUMN_KEYS).agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_values"),
        )

    profile_df = _profile_each_column(spark, tables, count_values).fillna(0)
    position = (F.col("position") + 1).alias("column_position")
    return profile_df.select(
        "table_name",
        "column_name",
        position,
        "data_type",
        "row_count",
        "null_count",
        "distinct_values",
    )


def _summarize_columns(
    spark: SparkSession, tables: Tables, build_type_sql: Callable[[str], str]
) -> DataFrame:
    """Run one global aggregation per table and unpivot the result into one row per column."""

    def summarize_table(name: str) -> list[tuple]:
        data_cols = get_data_columns(tables[name])
        measures = [
            f"struct({build_type_sql(col)}, count(*) - count({col}), count(*))"
            for col in map(quoted, data_cols)
        ]
        summaries = tables[name].selectExpr(*measures).first() if data_cols else []
        return [
            (name, column, *summary)
            for column, summary in zip(data_cols, summaries, strict=True)
        ]

    rows = [
        row
        for summaries in run_concurrently(spark, summarize_table, tables)
        for row in summaries
    ]
    schema = "table_name string, column_name string, inferred_type string, null_count long, total_records long"
    null_percent = percent(F.col("null_count"), F.col("total_records"))
    return create_local_df(spark, rows, schema).withColumn("null_percent", null_percent)


def _profile_each_table(
    spark: SparkSession,
    tables: Tables,
    profile_fn: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results as ``table_name`` plus the columns in ``schema``."""
    empty_df = create_local_df(spark, [], f"table_name string, {schema}")
    profiles = [
        profile_fn(df).select(F.lit(name), "*").toDF(*empty_df.columns)
        for name, df in tables.items()
    ]
    return union_all([empty_df, *profiles])


def _profile_each_column(
    spark: SparkSession, tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per data column with the ``profile_fn`` result for its values as strings, or nulls if it is empty.

    All tables are unpivoted and unioned, so the query plan stays small regardless of the number of columns.
    """
    metadata = []
    unpivoted_dfs = [
        create_local_df(spark, [], "table_number int, position int, value string")
    ]
    for table_number, (table, df) in enumerate(tables.items()):
        if data_cols := get_data_columns(df):
            types = dict(df.dtypes)
            metadata += [
                (table_number, position, table, name, types[name])
                for position, name in enumerate(data_cols)
            ]
            values_sql = ", ".join(f"string({quoted(name)})" for name in data_cols)
            unpivot_sql = f"posexplode(array({values_sql})) AS (position, value)"
            unpivoted_dfs.append(
                df.selectExpr(f"{table_number} AS table_number", unpivot_sql)
            )
    schema = "table_number int, position int, table_name string, column_name string, data_type string"
    return create_local_df(spark, metadata, schema).join(
        profile_fn(union_all(unpivoted_dfs)), _COLUMN_KEYS, "left"
    )


def _inferred_type_sql(text: str) -> str:
    """Build SQL that infers the narrowest type whose format and range fit every value in a column."""

    def type_mask(*names: str) -> int:
        return sum(_TYPE_BITS[name] for name in names)

    compatible_types = f"""CASE
        WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN CASE
            WHEN try_cast({text} AS DOUBLE) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {type_mask("int", "bigint", "double")}
            WHEN try_cast({text} AS BIGINT) IS NOT NULL THEN {type_mask("bigint", "double")}
            ELSE {type_mask("double")} END
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {type_mask("double")}
        WHEN {text} RLIKE r'{_DATE_OR_TIMESTAMP_PATTERN}' THEN CASE
            WHEN try_cast({text} AS TIMESTAMP) IS NULL THEN 0
            WHEN length({text}) = {len("yyyy-MM-dd")} THEN {type_mask("date", "timestamp")}
            ELSE {type_mask("timestamp")} END
        WHEN {text} RLIKE r'{_BOOLEAN_PATTERN}' THEN {type_mask("boolean")}
        WHEN {text} IS NOT NULL THEN 0 END"""
    masks = range(type_mask(*_TYPE_BITS) + 1)
    narrowest_types = [
        next((name for name, bit in _TYPE_BITS.items() if mask & bit), "string")
        for mask in masks
    ]
    return f"split('{' '.join(narrowest_types)}', ' ')[coalesce(bit_and({compatible_types}), 0)]"
