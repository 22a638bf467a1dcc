"""Normalization beyond basic cleaning: address standardization and parsing of locale-specific formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.conversions import day_first_timestamp, decimal_comma_double
from shopstrata.functions.text import standard_city, standard_state, standard_zip_prefix
from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.plans.cleaning import RULES, apply_defaults_and_casts

ADDRESS_NORMALIZERS = {
    "customer_zip_code_prefix": standard_zip_prefix,
    "customer_city": standard_city,
    "customer_state": standard_state,
}

ITEM_FALLBACK_PARSERS = {
    "shipping_limit_date": day_first_timestamp,
    "price": decimal_comma_double,
    "freight_value": decimal_comma_double,
}


def normalize_customer_addresses(customers: DataFrame) -> DataFrame:
    """Normalize each customer's address and flag whether it changed."""
    normalized_columns = [
        normalize(F.col(name)).alias(name)
        for name, normalize in ADDRESS_NORMALIZERS.items()
    ]
    with_originals = customers.select(
        "customer_id",
        F.struct(*ADDRESS_NORMALIZERS).alias("given"),
        *normalized_columns,
    )
    return with_originals.withColumn(
        "was_changed", F.col("given") != F.struct(*ADDRESS_NORMALIZERS)
    ).drop("given")


def normalize_item_formats(raw_order_items: DataFrame) -> DataFrame:
    """Clean items with fallback parsing of day-first dates and decimal commas, counting recovered and unparseable values.

    Deduplication runs before fallback parsing, so the retained row is the same as in the silver table.
    """
    rule = RULES["order_items"]
    original_columns = {name: f"_original_{name}" for name in ITEM_FALLBACK_PARSERS}
    with_originals = raw_order_items.withColumns(
        {copy_name: F.col(name) for name, copy_name in original_columns.items()}
    )
    deduplicated = deduplicate_by_key(
        apply_defaults_and_casts(with_originals, rule),
        rule.keys,
        last_resort=list(original_columns.values()),
    )

    def count_non_null(columns):
        return sum(F.col(name).isNotNull().cast("int") for name in columns)

    parsed = deduplicated.select(
        *rule.keys,
        *[
            F.coalesce(name, parse(F.col(original_columns[name]))).alias(name)
            for name, parse in ITEM_FALLBACK_PARSERS.items()
        ],
        count_non_null(ITEM_FALLBACK_PARSERS).alias("read"),
        count_non_null(original_columns.values()).alias("given"),
    )
    return parsed.select(
        *rule.keys,
        *ITEM_FALLBACK_PARSERS,
        (count_non_null(ITEM_FALLBACK_PARSERS) - F.col("read")).alias(
            "recovered_values"
        ),
        (F.col("given") - count_non_null(ITEM_FALLBACK_PARSERS)).alias("lost_values"),
    )
