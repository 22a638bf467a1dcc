"""Incremental restatement of the sales mart: maintain order lines by sale date and recompute the affected dates.

``lines`` holds the current row of every order and item, distinguished by ``dataset``, with the order's
``sale_date`` and ``is_sale`` flag. Items whose order has not arrived stay in the null date partition. Restating
a date therefore reads only its own partition, and finding the affected dates reads little more than id columns.

``versions`` holds the typed bronze rows of orders, items, products and customers, and ``updates`` holds
those not yet merged.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import INGESTED_AT, named
from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.functions.measures import sale_date
from shopstrata.operators.dedup import deduplicate_by_key, deduplicate_stored_by_key
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.operators.sieve import key_hash, split_by_bloom_filter
from shopstrata.plans.cleaning import RULES
from shopstrata.plans.details import is_delivered
from shopstrata.plans.marts import SALES_INPUTS, mart_sales_performance
from shopstrata.sources.partitions import Partitions, distinct_partitions, in_partitions

# Facts are stored in the lines table; dimensions are only referenced by key.
FACT_DATASETS = ("orders", "order_items")
DIMENSION_DATASETS = ("customers", "products")


def ingested_after(watermark: int | None) -> Column:
    """Match rows ingested after ``watermark`` (epoch microseconds). Parquet statistics let scans skip older loads."""
    return (
        F.lit(True)
        if watermark is None
        else F.col(INGESTED_AT) > F.timestamp_micros(F.lit(watermark))
    )


def build_current_lines(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Build lines from the latest order and item versions. Rows with no order id cannot be sales and are dropped."""
    orders, items = (versions[name].dropna(subset="order_id") for name in FACT_DATASETS)
    orders = _with_sale_columns(deduplicate_by_key(orders, RULES["orders"].keys))
    joined_items = lookup_join(
        pack_ids(items),
        pack_ids(orders.select("order_id", "sale_date", "is_sale")),
        "order_id",
        "left",
    )
    # The join already co-located each item's versions by packed order id, so no second shuffle is needed.
    colocated_items = unpack_ids(joined_items.withColumn("_order", F.col("order_id")))
    items = deduplicate_by_key(colocated_items, ["_order", "order_item_id"]).drop(
        "_order"
    )
    return union_all(
        df.withColumn("dataset", F.lit(name))
        for name, df in zip(FACT_DATASETS, (orders, items), strict=True)
    )


def find_dates_affected_by_facts(
    lines: DataFrame, updates: Mapping[str, DataFrame]
) -> dict[str | None, bool]:
    """Map each sale date that order and item updates can affect to whether a delivered order is involved."""
    affected_ids = _affected_order_ids(updates)
    existing_orders, _ = _split_by_ids(_filter_dataset(lines, "orders"), affected_ids)
    order_versions = union_all(
        [
            affected_ids.join(existing_orders, "order_id", "left"),
            _with_sale_columns(updates["orders"]),
        ]
    )
    dates = order_versions.groupBy("sale_date").agg(
        (F.count_if("is_sale") > 0).alias("has_sale")
    )
    return dict(dates.selectExpr("string(sale_date)", "has_sale").collect())


def upsert_lines(
    lines: DataFrame, updates: Mapping[str, DataFrame], dates: Partitions
) -> DataFrame:
    """Return the lines for ``dates`` with ``updates`` merged in. Only the affected orders are deduplicated.

    ``dates`` are the partitions returned by :func:`find_dates_affected_by_facts`.
    """
    existing_lines = lines.filter(in_partitions("sale_date", dates))
    affected_ids = _affected_order_ids(updates)
    affected_lines, unchanged_lines = _split_by_ids(existing_lines, affected_ids)

    def union_versions(name: str) -> DataFrame:
        return union_all([updates[name], _filter_dataset(affected_lines, name)]).select(
            *map(named, updates[name].columns)
        )

    return union_all(
        [
            unchanged_lines,
            build_current_lines({name: union_versions(name) for name in FACT_DATASETS}),
        ]
    )


def find_dates_affected_by_dimension(
    lines: DataFrame, dimension: str, bronze_df: DataFrame, is_new: Column
) -> Partitions:
    """Return the dates with sales for customers or products that are new or whose state or category changed.

    A best seller appears on every date, so rows re-sent with the same state or category are ignored.
    """
    [key], [attribute] = RULES[dimension].keys, SALES_INPUTS[dimension]
    affected_versions, _ = _split_by_ids(
        bronze_df, bronze_df.filter(is_new).select(key).distinct()
    )
    old_and_new = deduplicate_by_key(
        affected_versions.withColumn("_is_new", is_new), [key, "_is_new"]
    )
    has_changed = F.expr(
        f"every(_is_new) OR min(struct({attribute})) != max(struct({attribute}))"
    )
    changed_keys = (
        old_and_new.groupBy(key)
        .agg(has_changed.alias("differs"))
        .filter("differs")
        .select(key)
    )
    affected_lines, _ = _split_by_ids(
        lines.filter("is_sale").dropna(subset=key), changed_keys
    )
    return distinct_partitions(affected_lines, F.col("sale_date"))


def select_inputs_for_dates(
    lines: DataFrame, versions: Mapping[str, DataFrame], dates: Partitions
) -> dict[str, DataFrame]:
    """Return the orders and items sold on ``dates``, and the current customers and products they reference.

    Bloom filter false positives may add a few unreferenced customers and products.
    """
    orders, items = (
        _filter_dataset(
            lines.filter(in_partitions("sale_date", dates)).filter("is_sale"), name
        )
        for name in FACT_DATASETS
    )

    def select_referenced_rows(fact_df: DataFrame, dimension: str) -> DataFrame:
        keys = RULES[dimension].keys
        candidates, _ = split_by_bloom_filter(
            versions[dimension], keys, fact_df.select(key_hash(keys))
        )
        return deduplicate_stored_by_key(candidates, keys)

    inputs = {
        "orders": orders,
        "order_items": items,
        "customers": select_referenced_rows(orders, "customers"),
        "products": select_referenced_rows(items, "products"),
    }
    return {
        name: df.select(*RULES[name].keys, *SALES_INPUTS[name])
        for name, df in inputs.items()
    }


def sales_mart(
    lines: DataFrame, versions: Mapping[str, DataFrame], dates: Partitions
) -> DataFrame:
    """Compute ``mart_sales_performance`` for ``dates``, reading only those partitions of ``lines``."""
    return mart_sales_performance(**select_inputs_for_dates(lines, versions, dates))


def _with_sale_columns(orders: DataFrame) -> DataFrame:
    return orders.withColumns({"sale_date": sale_date(), "is_sale": is_delivered()})


def _filter_dataset(lines: DataFrame, dataset: str) -> DataFrame:
    return lines.filter(F.col("dataset") == dataset)


def _split_by_ids(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows matching ``ids`` and the rest. A Bloom filter avoids shuffling most unmatched rows."""
    candidates, non_candidates = split_by_bloom_filter(
        df, ids.columns, ids.select(key_hash(ids.columns))
    )
    matched, unmatched = (
        lookup_join(candidates, ids, ids.columns, how) for how in ("semi", "anti")
    )
    return matched, non_candidates.union(unmatched)


def _affected_order_ids(updates: Mapping[str, DataFrame]) -> DataFrame:
    return (
        union_all(updates[name].select("order_id") for name in FACT_DATASETS)
        .dropna()
        .distinct()
    )
