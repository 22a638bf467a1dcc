"""Bronze-to-silver cleaning driven by declarative rules: fill defaults, cast types and deduplicate by key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.casting import cast_columns, fill_defaults
from shopstrata.operators.dedup import (
    select_dedup_columns,
    deduplicate_by_key,
    deduplicate_stored_by_key,
)


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning configuration for one table. Unlisted columns pass through as strings."""

    keys: Sequence[str]
    timestamps: Sequence[str] = ()
    doubles: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Without a key, deduplication would collapse the whole table to a single row.
        if not self.keys or isinstance(self.keys, str):
            raise ValueError("A cleaning rule needs a list of one or more key columns.")

    @property
    def types(self) -> dict[str, str]:
        return dict.fromkeys(self.timestamps, "timestamp") | dict.fromkeys(
            self.doubles, "double"
        )


# The keys, column types and defaults of the marketplace's nine datasets.
RULES = {
    "orders": CleaningRule(
        keys=("order_id",),
        timestamps=(
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
    ),
    "order_items": CleaningRule(
        keys=("order_id", "order_item_id"),
        timestamps=("shipping_limit_date",),
        doubles=("price", "freight_value"),
    ),
    "order_payments": CleaningRule(
        keys=("order_id", "payment_sequential"), doubles=("payment_value",)
    ),
    "order_reviews": CleaningRule(
        keys=("review_id",),
        timestamps=("review_creation_date", "review_answer_timestamp"),
    ),
    "customers": CleaningRule(keys=("customer_id",)),
    "sellers": CleaningRule(keys=("seller_id",)),
    "products": CleaningRule(
        keys=("product_id",),
        doubles=(
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
        defaults={"product_category_name": "Unknown"},
    ),
    "geolocation": CleaningRule(
        keys=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
        doubles=("geolocation_lat", "geolocation_lng"),
    ),
    "category_translation": CleaningRule(keys=("product_category_name",)),
}

# Stock receipts are loaded separately from the nine datasets.
STOCK_RECEIPTS = CleaningRule(
    keys=("receipt_id",), timestamps=("received_at",), doubles=("units",)
)


def apply_defaults_and_casts(
    raw_df: DataFrame, rule: CleaningRule, strict: bool = False
) -> DataFrame:
    """Apply the rule's defaults and type casts to all bronze rows."""
    return cast_columns(
        fill_defaults(add_missing_columns(raw_df, rule), rule.defaults),
        rule.types,
        strict,
    )


def add_missing_columns(raw_df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Add a null column for each column in the rule that has not yet appeared in any source file."""
    existing = {name.lower() for name in raw_df.columns}
    missing = [
        name
        for name in (*rule.keys, *rule.defaults, *rule.types)
        if name.lower() not in existing
    ]
    return (
        raw_df.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
        if missing
        else raw_df
    )


def clean_table(
    raw_df: DataFrame, rule: CleaningRule, strict: bool = False
) -> DataFrame:
    """Return the latest row per key, compared after casting. No columns are dropped and no other rows are filtered."""
    return deduplicate_by_key(apply_defaults_and_casts(raw_df, rule, strict), rule.keys)


def clean_stored_table(raw_df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Clean a stored table like :func:`clean_table`, shuffling only rows with duplicate keys."""
    return deduplicate_stored_by_key(apply_defaults_and_casts(raw_df, rule), rule.keys)


def select_typed_versions(
    raw_df: DataFrame, rule: CleaningRule, columns: Sequence[str]
) -> DataFrame:
    """Return all typed bronze rows, pruned to the columns needed to find each key's latest values of ``columns``."""
    return select_dedup_columns(
        apply_defaults_and_casts(raw_df, rule), [*rule.keys, *columns]
    )


def clean_columns(
    raw_df: DataFrame, rule: CleaningRule, columns: Sequence[str]
) -> DataFrame:
    """Return only the keys and ``columns`` of :func:`clean_table`. Cheaper for jobs that do not write to silver."""
    if not columns:
        return apply_defaults_and_casts(raw_df, rule).select(*rule.keys).distinct()
    return deduplicate_by_key(
        select_typed_versions(raw_df, rule, columns), rule.keys
    ).select(*rule.keys, *columns)
