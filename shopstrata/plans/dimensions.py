"""The five dimensions of the star schema. Every non-null foreign key in a fact matches exactly one dimension row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.geo import is_valid_point
from shopstrata.functions.measures import sale_date
from shopstrata.operators.group_statistics import compute_medians, compute_modes
from shopstrata.operators.joins import lookup_join

ZIP_PREFIX = "zip_code_prefix"


def dim_date(orders: DataFrame) -> DataFrame:
    """Build one row per day from the first sale date to the last, with calendar and ISO week attributes."""
    date_range = orders.agg(
        F.sequence(F.min(sale_date()), F.max(sale_date())).alias("days")
    )
    day = F.col("calendar_date")
    return date_range.select(F.explode("days").alias("calendar_date")).withColumns(
        {
            "date_key": F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day),
            "calendar_year": F.year(day),
            "calendar_quarter": F.quarter(day),
            "calendar_month": F.month(day),
            "day_of_month": F.dayofmonth(day),
            "day_of_week": F.weekday(day) + 1,
            "is_weekend": F.weekday(day) >= 5,
            "iso_year": F.extract(F.lit("YEAROFWEEK"), day),
            "iso_week": F.weekofyear(day),
        }
    )


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the median of each zip prefix's valid coordinates, which is robust to occasional sign errors."""
    points = geolocation.filter(_is_valid_point()).selectExpr(
        f"geolocation_zip_code_prefix AS {ZIP_PREFIX}",
        "geolocation_lat AS latitude",
        "geolocation_lng AS longitude",
    )
    return compute_medians(points, ZIP_PREFIX, ["latitude", "longitude"])


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """Build one row per zip prefix with coordinates, city and state, so that fact joins do not fan out.

    City and state are the most frequent spellings among all points, valid or not.
    """
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(ZIP_PREFIX),
        _is_valid_point().alias("is_valid"),
        F.col("geolocation_city").alias("city_name"),
        F.col("geolocation_state").alias("state_code"),
    ).dropna(subset=[ZIP_PREFIX])
    return (
        points.groupBy(ZIP_PREFIX)
        .agg(F.count_if("is_valid").alias("valid_points"))
        .join(compute_zip_coordinates(geolocation), ZIP_PREFIX, "left")
        .join(
            compute_modes(points, ZIP_PREFIX, ["city_name", "state_code"]),
            ZIP_PREFIX,
            "left",
        )
        .select(
            ZIP_PREFIX,
            "latitude",
            "longitude",
            "valid_points",
            "city_name",
            "state_code",
        )
    )


def dim_customer(
    customers: DataFrame, orders: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """Build the customer dimension with coordinates, adding placeholders for IDs found only in orders."""
    attributes = customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    geocoded = with_coordinates(attributes, "customer_zip_code_prefix", dim_geography)
    return _with_placeholders(geocoded, orders, "customer_id")


def dim_seller(
    sellers: DataFrame, order_items: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """Build the seller dimension with coordinates, adding placeholders for IDs found only in items."""
    attributes = sellers.select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )
    geocoded = with_coordinates(attributes, "seller_zip_code_prefix", dim_geography)
    return _with_placeholders(geocoded, order_items, "seller_id")


def dim_product(
    products: DataFrame, category_translation: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build the product dimension with English category and volume, adding placeholders for IDs found only in items."""
    volume = (
        F.col("product_length_cm")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )
    products_with_volume = products.select(
        "product_id",
        "product_category_name",
        "product_weight_g",
        volume.alias("product_volume_cm3"),
    )
    translations = category_translation.select(
        "product_category_name", "product_category_name_english"
    )
    attributes = lookup_join(
        products_with_volume, translations, "product_category_name", "left"
    ).select(
        "product_id", *translations.columns, "product_weight_g", "product_volume_cm3"
    )
    return _with_placeholders(attributes, order_items, "product_id")


def with_coordinates(
    df: DataFrame, zip_column: str, dim_geography: DataFrame
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` by joining on ``zip_column``; both are null if the prefix has no coordinates."""
    coordinates = dim_geography.select(
        F.col(ZIP_PREFIX).alias(zip_column), "latitude", "longitude"
    )
    return lookup_join(df, coordinates, zip_column, "left").select(
        *df.columns, "latitude", "longitude"
    )


def _is_valid_point() -> Column:
    return is_valid_point(F.col("geolocation_lat"), F.col("geolocation_lng"))


def _with_placeholders(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    has_key = F.col(key).isNotNull()
    fact_keys = facts.filter(has_key).select(key).distinct()
    members = dimension.filter(has_key).withColumn("is_placeholder", F.lit(False))
    return members.join(fact_keys, key, "full").fillna({"is_placeholder": True})
