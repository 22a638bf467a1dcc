"""Ingestion monitoring: load volumes, outages, late-arriving records and schema drift.

Bronze rows are always aggregated first, so window functions process one row per day, load or schema version.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.columns import INGESTED_AT, SOURCE_FILE, get_data_columns, quoted
from shopstrata.functions.measures import PURCHASED_AT
from shopstrata.operators.joins import (
    as_of_join,
    join_null_safe,
    lookup_join,
    union_all,
)
from shopstrata.plans.cleaning import RULES, clean_columns
from shopstrata.session import create_local_df
from shopstrata.sources.audit import SUCCESS

ORDER_DATASETS = ("orders", "order_items", "order_payments", "order_reviews")
ITEM_JOIN_KEYS = ("order_id", "product_id", "seller_id")

BASELINE_DAYS = 7
ANOMALY_FACTOR = 2


def audit_backfill_counts(
    audit_log: DataFrame, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Backfill the row and file counts of each logged load from bronze lineage columns.

    A row is attributed to its table's first successful load that ended at or after the row's ingestion time.
    """
    loads = (
        audit_log.filter(F.col("status") == SUCCESS)
        .groupBy("table_name", "load_end_time")
        .agg(F.min("log_id").alias("log_id"))
    )
    previous_end = F.lag("load_end_time").over(
        Window.partitionBy("table_name").orderBy("load_end_time")
    )
    interval_start = F.coalesce(
        previous_end + F.expr("INTERVAL 1 MICROSECOND"), "load_end_time"
    )
    file_row_counts = (
        _union_lineage(bronze).groupBy("table_name", INGESTED_AT, SOURCE_FILE).count()
    )
    load_counts = (
        as_of_join(
            file_row_counts,
            loads.withColumn("covers_from", interval_start),
            "table_name",
            INGESTED_AT,
            "covers_from",
        )
        .filter(F.col(INGESTED_AT) <= F.col("load_end_time"))
        .groupBy("log_id")
        .agg(
            F.sum("count").alias("rows_loaded"),
            F.count_distinct(SOURCE_FILE).alias("files_loaded"),
        )
    )
    entries = audit_log.select("log_id", "table_name", "load_end_time", "status")
    return entries.join(load_counts, "log_id", "left").fillna(0)


def audit_outages(audit_log: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Group each dataset's consecutive failed loads into outages, with the recovery load's time and row count."""
    log_window = Window.partitionBy("table_name").orderBy("load_end_time", "log_id")
    is_failure = F.col("status") != SUCCESS
    entries = audit_log.withColumns(
        {
            "opens_outage": is_failure
            & ~F.lag(is_failure, default=False).over(log_window),
            "following": F.lead(F.struct("log_id", "load_end_time")).over(log_window),
        }
    )
    last_failure = F.max(
        F.struct("load_end_time", "log_id", "error_message", "following")
    )
    outages = (
        entries.filter(is_failure)
        .withColumn(
            "outage_number", F.count_if("opens_outage").over(log_window).cast("int")
        )
        .groupBy("table_name", "outage_number")
        .agg(
            F.min("load_end_time").alias("first_failure"),
            last_failure["load_end_time"].alias("last_failure"),
            F.count("*").alias("failed_loads"),
            last_failure["error_message"].alias("last_error"),
            last_failure["following"]["load_end_time"].alias("recovered_at"),
            last_failure["following"]["log_id"].alias("log_id"),
        )
    )
    load_counts = audit_backfill_counts(audit_log, bronze).selectExpr(
        "log_id", "rows_loaded AS recovery_rows"
    )
    return outages.join(load_counts, "log_id", "left").drop("log_id")


def load_volume_anomalies(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each table's daily row count against the previous week's average, zero-filling days without rows."""
    date_window = Window.partitionBy("table_name").orderBy("load_date")
    daily_counts = (
        _union_lineage(bronze)
        .groupBy("table_name", F.to_date(INGESTED_AT).alias("load_date"))
        .count()
    )
    gap_end = F.coalesce(
        F.date_sub(F.lead("load_date").over(date_window), 1), "load_date"
    )
    gap_filled = (
        daily_counts.withColumn("days", F.sequence("load_date", gap_end))
        .select(
            "table_name",
            "count",
            F.posexplode("days").alias("days_since_load", "load_date"),
        )
        .select(
            "table_name",
            "load_date",
            F.when(F.col("days_since_load") == 0, F.col("count"))
            .otherwise(0)
            .alias("rows_loaded"),
        )
    )
    baseline_window = date_window.rowsBetween(-BASELINE_DAYS, -1)
    has_full_baseline = F.count("*").over(baseline_window) == BASELINE_DAYS
    row_count = F.col("rows_loaded")
    baseline = F.col("usual_rows")
    status = (
        F.when(baseline.isNull(), "new")
        .when((row_count == 0) & (baseline > 0), "missing")
        .when(row_count < baseline / ANOMALY_FACTOR, "low")
        .when(row_count > baseline * ANOMALY_FACTOR, "high")
        .otherwise("normal")
    )
    with_baseline = gap_filled.withColumn(
        "usual_rows", F.when(has_full_baseline, F.avg(row_count).over(baseline_window))
    )
    return with_baseline.withColumn("volume_status", status)


def late_arrivals(bronze: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    """Compute the distribution of days from purchase to first ingestion for orders, items, payments and reviews."""

    def get_first_arrivals(table_name: str) -> DataFrame:
        rule = RULES[table_name]
        arrivals = (
            bronze[table_name]
            .groupBy(*rule.keys)
            .agg(F.min(INGESTED_AT).alias("arrived_at"))
        )
        if "order_id" not in rule.keys:
            current_order_ids = clean_columns(bronze[table_name], rule, ["order_id"])
            arrivals = join_null_safe(arrivals, current_order_ids, rule.keys, "inner")
        return arrivals.select(
            F.lit(table_name).alias("table_name"), "order_id", "arrived_at"
        )

    purchases = orders.select("order_id", PURCHASED_AT).dropna()
    lag_counts = (
        lookup_join(
            union_all(map(get_first_arrivals, ORDER_DATASETS)), purchases, "order_id"
        )
        .groupBy("table_name", F.datediff("arrived_at", PURCHASED_AT).alias("lag_days"))
        .agg(F.count("*").alias("record_count"))
    )
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("record_count").over(table_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "arrived_share", cumulative_count / F.sum("record_count").over(table_window)
    )


def schema_versions(headers: DataFrame) -> DataFrame:
    """List each dataset's schema versions, numbered by first appearance, with the columns each added or dropped.

    ``headers`` has one row per file: ``table_name``, ``path``, ``landed_at`` and ``header``.
    """
    schemas = headers.groupBy("table_name", "header").agg(
        F.min(F.struct("landed_at", "path")).alias("first_file"),
        F.count("*").alias("file_count"),
    )
    version_window = Window.partitionBy("table_name").orderBy("first_file")
    header = F.col("header")
    previous_header = F.coalesce(F.lag(header).over(version_window), header)
    return schemas.select(
        "table_name",
        F.row_number().over(version_window).alias("version_number"),
        F.array_join(header, ",").alias("column_names"),
        F.col("first_file.landed_at").alias("first_seen"),
        "file_count",
        F.array_join(F.sort_array(F.array_except(header, previous_header)), ",").alias(
            "added_columns"
        ),
        F.array_join(F.sort_array(F.array_except(previous_header, header)), ",").alias(
            "dropped_columns"
        ),
    )


def file_control_totals(
    headers: DataFrame, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the records, non-null values and characters in bronze for each loaded file and header column.

    The source system can reconcile against these totals to verify that nothing was lost, truncated or swapped.
    """
    spark = headers.sparkSession
    join_keys = ["table_name", SOURCE_FILE]
    columns_by_table = {
        table_name: get_data_columns(df) for table_name, df in bronze.items()
    }
    schemas = create_local_df(
        spark,
        [
            (table_name, columns, [column.lower() for column in columns])
            for table_name, columns in columns_by_table.items()
        ],
        "table_name string, names array<string>, lower_names array<string>",
    )
    file_totals = headers.withColumnRenamed("path", SOURCE_FILE).join(
        _totals_by_position(spark, bronze), join_keys
    )
    columns = file_totals.join(schemas, "table_name").withColumn(
        "column_name", F.explode(F.array_distinct("header"))
    )
    # Fall back to a case-insensitive match, since header and bronze column names may differ in case.
    exact_position = "array_position(names, column_name)"
    case_insensitive_position = "array_position(lower_names, lower(column_name))"
    total = F.expr(
        f"get(totals, int(IF({exact_position} > 0, {exact_position}, {case_insensitive_position})) - 1)"
    )
    matched = columns.withColumn("total", total).filter(F.isnotnull("total"))
    return matched.select(*join_keys, "column_name", "record_count", "total.*")


def _totals_by_position(
    spark: SparkSession, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each file's ``record_count`` and ``totals`` per data column, in a single aggregation over all tables."""
    length_dfs, max_columns = [
        create_local_df(
            spark, [], f"table_name string, {SOURCE_FILE} string, lengths array<int>"
        )
    ], 1
    for table_name, df in bronze.items():
        length_exprs = [f"length({quoted(column)})" for column in get_data_columns(df)]
        lengths_array = (
            F.expr(f"array({', '.join(length_exprs)})")
            .cast("array<int>")
            .alias("lengths")
        )
        length_dfs.append(
            df.select(F.lit(table_name).alias("table_name"), SOURCE_FILE, lengths_array)
        )
        max_columns = max(max_columns, len(length_exprs))
    totals_sql = ", ".join(
        f"struct(count(get(lengths, {index})) AS filled_values, zeroifnull(sum(get(lengths, {index}))) AS total_chars)"
        for index in range(max_columns)
    )
    grouped_by_file = union_all(length_dfs).groupBy("table_name", SOURCE_FILE)
    return grouped_by_file.agg(
        F.count("*").alias("record_count"),
        F.expr(f"array({totals_sql})").alias("totals"),
    )


def _union_lineage(bronze: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(table_name).alias("table_name"), INGESTED_AT, SOURCE_FILE)
        for table_name, df in bronze.items()
    )
