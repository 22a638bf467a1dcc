"""Queries that build the silver tables from bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.jobs.silver import build_silver, build_silver_strictly
from shopstrata.operators.dedup import deduplicate_by_content
from shopstrata.operators.profiling import profile_stored_columns
from shopstrata.plans import normalization
from shopstrata.plans.cleaning import RULES
from shopstrata.queries.ingestion import CUSTOMER_COLUMNS
from shopstrata.queries.snapshot import Snapshot, read_without_metadata
from shopstrata.sources.lakehouse import DEFAULT_ENVIRONMENT
from shopstrata.streaming.ingest import LoadOptions


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    env: str = DEFAULT_ENVIRONMENT,
    strict: bool = False,
) -> DataFrame:
    """Return the latest row per order with parsed timestamps. With ``strict``, an invalid timestamp fails the job."""
    return _rebuild_silver_table(spark, data_dir, "orders", env, strict)


def clean_products(
    spark: SparkSession,
    data_dir: str,
    env: str = DEFAULT_ENVIRONMENT,
    strict: bool = False,
) -> DataFrame:
    """Return the latest row per product, with numeric measurements and ``Unknown`` for a missing category."""
    return _rebuild_silver_table(spark, data_dir, "products", env, strict)


def clean_order_items(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the latest row per order line. Unparseable amounts and dates become null and their rows are kept."""
    return _rebuild_silver_table(spark, data_dir, "order_items", env)


def clean_order_payments(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the latest row per order payment, with a numeric amount."""
    return _rebuild_silver_table(spark, data_dir, "order_payments", env)


def clean_order_reviews(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the latest row per review with parsed timestamps. A review linked to two orders keeps only one."""
    return _rebuild_silver_table(spark, data_dir, "order_reviews", env)


def clean_customers(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the latest row per customer account."""
    return _rebuild_silver_table(spark, data_dir, "customers", env)


def clean_geolocation(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Deduplicate geolocation points within each zip prefix, comparing coordinates numerically."""
    return _rebuild_silver_table(spark, data_dir, "geolocation", env)


def clean_sellers(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the latest row per seller."""
    return _rebuild_silver_table(spark, data_dir, "sellers", env)


def clean_category_translation(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the latest English translation per category name."""
    return _rebuild_silver_table(spark, data_dir, "category_translation", env)


def clean_tables_by_rules(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Clean all tables except orders and products in one job, and profile every stored column."""
    table_names = [name for name in RULES if name not in ("orders", "products")]
    lake = Snapshot(spark, data_dir).lakehouse_with_silver(*table_names, env=env)
    return profile_stored_columns(
        spark, {name: lake.silver(name).read() for name in table_names}
    )


def clean_strict_mode(
    spark: SparkSession, data_dir: str, env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Run strict cleaning on every table with type casts, and report the columns that caused a table to be rejected."""
    table_names = [name for name, rule in RULES.items() if rule.types]
    return build_silver_strictly(
        Snapshot(spark, data_dir).lakehouse(*table_names, env=env), table_names
    )


def overwrite_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customers, ingest landing files that add ``customer_channel``, and rebuild with the new schema."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lakehouse_with_silver("customers")
    snapshot.load(
        lake, snapshot.land("customers"), LoadOptions(arrivals=snapshot.arrivals())
    )
    build_silver(lake, ["customers"])
    customers = lake.silver("customers").read()
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in CUSTOMER_COLUMNS
        if name not in customers.columns
    }
    return customers.withColumns(missing_columns).select(*CUSTOMER_COLUMNS)


def distinct_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze order items by content, adding each record's hash and occurrence count."""
    return deduplicate_by_content(Snapshot(spark, data_dir).raw("order_items"))


def normalize_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer addresses so that different spellings of the same location match."""
    silver = Snapshot(spark, data_dir).cleaned(
        customers=list(normalization.ADDRESS_NORMALIZERS)
    )
    return normalization.normalize_customer_addresses(**silver)


def normalize_item_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day-first dates and decimal commas in order items that standard cleaning converts to null."""
    return normalization.normalize_item_formats(
        Snapshot(spark, data_dir).raw("order_items")
    )


def _rebuild_silver_table(
    spark: SparkSession, data_dir: str, name: str, env: str, strict: bool = False
) -> DataFrame:
    lake = Snapshot(spark, data_dir).lakehouse(name, env=env)
    build_silver(lake, [name], strict=strict)
    return read_without_metadata(lake.silver(name))
