"""Expose an environment's tables to SQL and dashboard tools as ``<env>_<layer>.<table>``."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shopstrata.columns import COPY, quoted
from shopstrata.sources import files
from shopstrata.sources.lakehouse import LAYERS, Lakehouse
from shopstrata.sources.table import NULL_PARTITION, Table


def register_views(lake: Lakehouse) -> list[str]:
    """Create or replace a view in the session catalog for every table, and return the view names.

    Each view resolves the table's current directories at query time, so no metastore sync is needed.
    Register the views again after adding tables or columns, or changing a table's partitioning.
    """
    view_names = []
    for layer in LAYERS:
        database = f"{lake.env}_{layer}"
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name in lake.table_names(layer):
            table = lake.table(layer, name)
            view_spec = f"{quoted(database)}.{quoted(name)} {_comments_sql(table)}"
            lake.spark.sql(
                f"CREATE OR REPLACE VIEW {view_spec} AS {_select_table_sql(table)}"
            )
            view_names.append(f"{database}.{name}")
    return view_names


def _comments_sql(table: Table) -> str:
    def format_comment(text: str | None) -> str:
        return (
            " COMMENT '{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
            if text
            else ""
        )

    metadata = table.describe()
    columns = [
        quoted(column.name) + format_comment(column.metadata.get("comment"))
        for column in metadata.schema
    ]
    return f"({', '.join(columns)}){format_comment(metadata.comment)}"


def _select_table_sql(table: Table) -> str:
    metadata = table.describe()
    path = files.qualify_path(table.spark, table.path)
    if metadata.current is None:
        data_dirs = filter(None, [metadata.adopted_path, path])
        return " UNION ALL ".join(
            _select_folder_sql(table.spark, data_dir, metadata.schema)
            for data_dir in data_dirs
        )
    dir_expr = f"'{COPY}=' || {COPY}"
    if partition_column := metadata.partition_by:
        dir_expr = f"'{partition_column}=' || coalesce(string({partition_column}), '{NULL_PARTITION}') || '/' || {dir_expr}"
    current_dirs_sql = (
        f"SELECT `current` FROM json.{quoted(f'{path}.json')} WITH (multiLine = true)"
    )
    is_current = f"array_contains(({current_dirs_sql}), {dir_expr})"
    return _select_folder_sql(
        table.spark, f"{path}/{metadata.layout}", metadata.schema, is_current
    )


def _select_folder_sql(
    spark: SparkSession, data_dir: str, schema: StructType, condition: str = "true"
) -> str:
    """Build a query that selects all schema columns from a directory, using null for columns absent from its files."""
    is_empty = (
        not files.has_entries(spark, data_dir)
        or spark.read.schema(schema).parquet(data_dir).isEmpty()
    )
    source = (
        "range(0)"
        if is_empty
        else f"parquet.{quoted(data_dir)} WITH (mergeSchema = true) WHERE {condition}"
    )
    source_columns = [] if is_empty else spark.sql(f"SELECT * FROM {source}").columns

    def column_or_null(name: str) -> str:
        return (
            quoted(name)
            if name in source_columns
            else f"CAST(NULL AS {schema[name].dataType.simpleString()})"
        )

    return f"SELECT {', '.join(f'{column_or_null(name)} AS {quoted(name)}' for name in schema.names)} FROM {source}"
