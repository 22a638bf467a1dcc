"""Data quality checks: validation rules, referential integrity, duplicate key conflicts and rows to quarantine."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import INGESTED_AT, get_data_columns, named, quoted
from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.operators.sieve import key_hash, mark_candidates
from shopstrata.plans.cleaning import RULES, CleaningRule, apply_defaults_and_casts
from shopstrata.session import create_local_df


@dataclass(frozen=True)
class QualityRule:
    """A validation rule for a silver table. A row fails when the SQL condition ``fails_when`` is true."""

    table_name: str
    rule_name: str
    fails_when: str


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key between two silver tables."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


MAX_FAILURE_RATE = 0.01

QUALITY_RULES = (
    QualityRule("orders", "id_present", "order_id IS NULL"),
    QualityRule("orders", "purchase_present", "order_purchase_timestamp IS NULL"),
    QualityRule(
        "orders",
        "delivery_present",
        "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
    ),
    QualityRule(
        "orders",
        "delivery_after_purchase",
        "order_delivered_customer_date < order_purchase_timestamp",
    ),
    QualityRule("order_items", "price_valid", "price IS NULL OR price < 0"),
    QualityRule(
        "order_items", "freight_valid", "freight_value IS NULL OR freight_value < 0"
    ),
    QualityRule(
        "order_payments", "value_valid", "payment_value IS NULL OR payment_value < 0"
    ),
    QualityRule(
        "order_reviews",
        "score_valid",
        "(try_cast(review_score AS DOUBLE) IN (1, 2, 3, 4, 5)) IS NOT TRUE",
    ),
    QualityRule(
        "geolocation",
        "point_valid",
        "(abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180) IS NOT TRUE",
    ),
)

FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("order_payments", "order_id", "orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "orders", "order_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)


def check_rules(
    silver: Mapping[str, DataFrame],
    rules: Sequence[QualityRule] = QUALITY_RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Count the rows that fail each rule and check them against ``max_failure_rate``. Each table is scanned once."""
    checks_by_table = defaultdict(list)
    for rule in rules:
        failed_count = F.count_if(F.expr(rule.fails_when))
        checks_by_table[rule.table_name].append(
            F.struct(
                F.lit(rule.rule_name).alias("rule_name"),
                failed_count.alias("failed_rows"),
            )
        )
    counts = union_all(
        silver[name]
        .agg(F.count("*").alias("checked_rows"), F.array(*checks).alias("results"))
        .select(F.lit(name).alias("table_name"), "checked_rows", F.inline("results"))
        for name, checks in checks_by_table.items()
    )
    is_accepted = F.col("failed_rows") <= F.col("checked_rows") * F.lit(
        Decimal(str(max_failure_rate))
    )
    return counts.select(
        "table_name",
        "rule_name",
        "checked_rows",
        "failed_rows",
        is_accepted.alias("accepted"),
    )


def check_referential_integrity(
    silver: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the null and orphaned values of each foreign key.

    Instead of one join per foreign key, each table is scanned once for all its parent and child key columns,
    and a single aggregation by foreign key and value matches the two sides.
    """

    def build_key_struct(fk_index: int, column: str, is_child: bool) -> Column:
        return F.expr(
            f"struct({fk_index} AS relation, {quoted(column)} AS value, {is_child} AS is_child)"
        )

    keys_by_table = defaultdict(list)
    for index, foreign_key in enumerate(foreign_keys):
        keys_by_table[foreign_key.child_table].append(
            build_key_struct(index, foreign_key.child_column, is_child=True)
        )
        keys_by_table[foreign_key.parent_table].append(
            build_key_struct(index, foreign_key.parent_column, is_child=False)
        )
    key_stats = (
        union_all(
            silver[table].select(F.inline(F.array(*keys)))
            for table, keys in keys_by_table.items()
        )
        .groupBy("relation", "value")
        .agg(
            F.count_if("is_child").alias("children"),
            F.bool_and("is_child").alias("has_no_parent"),
        )
    )
    is_orphan = F.col("value").isNotNull() & F.col("has_no_parent")
    counts = key_stats.groupBy("relation").agg(
        F.sum("children").alias("child_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("children"))).alias("null_keys"),
        F.sum(F.when(is_orphan, F.col("children"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
    fk_metadata = create_local_df(
        counts.sparkSession,
        [
            (index, fk.child_table, fk.child_column, fk.parent_table)
            for index, fk in enumerate(foreign_keys)
        ],
        "relation int, child_table string, child_column string, parent_table string",
    )
    return fk_metadata.join(counts, "relation", "left").drop("relation").fillna(0)


def count_duplicate_key_conflicts(
    bronze: Mapping[str, DataFrame], rules: Mapping[str, CleaningRule] = RULES
) -> DataFrame:
    """Count each table's duplicate keys, keys with conflicting rows, and keys with conflicts in their latest load.

    Rows are compared by a 64-bit hash, so a single aggregation by key over a few columns yields every count.
    """

    def compute_key_stats(name: str) -> DataFrame:
        typed_df = apply_defaults_and_casts(bronze[name], rules[name])
        keys = [quoted(key) for key in rules[name].keys]
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_args = ", ".join(
            f"{column}, isnull({column})"
            for column in map(quoted, get_data_columns(typed_df))
        )
        row_hashes = typed_df.selectExpr(
            *keys,
            f"xxhash64({hash_args}) AS _print",
            f"unix_micros({INGESTED_AT}) AS _load",
        )
        per_key = row_hashes.groupBy(keys).agg(
            F.expr("count(*) AS _rows"),
            F.expr("min(_print) != max(_print) AS _conflicting"),
            F.expr(
                "min(struct(-_load, _print))._print != max(struct(_load, _print))._print AS _tied"
            ),
        )
        return per_key.select(
            F.lit(name).alias("table_name"), "_rows", "_conflicting", "_tied"
        )

    key_stats = union_all(map(compute_key_stats, bronze))
    counts = key_stats.groupBy("table_name").agg(
        F.sum("_rows").alias("raw_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if("_conflicting").alias("conflicting_keys"),
        F.count_if("_tied").alias("tied_keys"),
        F.max("_rows").alias("most_rows_per_key"),
    )
    table_names = create_local_df(
        counts.sparkSession, [(name,) for name in bronze], "table_name string"
    )
    return table_names.join(counts, "table_name", "left").fillna(0)


def flag_invalid_items(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column listing each cleaned item's failed checks alphabetically, or null if it is valid.

    Orphan keys are found among the distinct ids, and only the items that may reference one are shuffled.
    """
    failure_conditions = {
        "bad_freight": F.expr("freight_value IS NULL OR freight_value < 0"),
        "bad_price": F.expr("price IS NULL OR price < 0"),
        "missing_key": F.expr("order_id IS NULL OR order_item_id IS NULL"),
    }
    parents = {"order": orders, "product": products, "seller": sellers}
    orphan_keys = {
        entity: _find_orphan_keys(order_items, parent_df, f"{entity}_id")
        for entity, parent_df in parents.items()
    }
    marked_items = order_items
    for entity, ids in orphan_keys.items():
        marked_items = mark_candidates(
            marked_items,
            ids.columns,
            ids.select(key_hash(ids.columns)),
            f"_may_lack_{entity}",
        )
    is_candidate = F.expr(" OR ".join(f"_may_lack_{entity}" for entity in orphan_keys))
    candidates = marked_items.filter(is_candidate)
    for entity, ids in orphan_keys.items():
        candidates = lookup_join(
            candidates,
            ids.withColumn(f"_lacks_{entity}", F.lit(True)),
            f"{entity}_id",
            "left",
        )
        failure_conditions[f"unknown_{entity}"] = F.expr(
            f"{entity}_id IS NULL OR _lacks_{entity}"
        )
    checked_items = union_all([marked_items.filter(~is_candidate), candidates])
    reasons = F.concat_ws(
        ",",
        *[
            F.when(failure_conditions[name], name)
            for name in sorted(failure_conditions)
        ],
    )
    return checked_items.select(
        *map(named, order_items.columns), F.nullif(reasons, F.lit("")).alias("reasons")
    )


def _find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    child_keys, parent_keys = (
        pack_ids(df.select(key).dropna()) for df in (child_df, parent_df)
    )
    return unpack_ids(child_keys.distinct().join(parent_keys, key, "anti"))


def flag_split_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Add a ``reason`` column flagging reviews that a legacy loader split at a line break; null for other rows.

    The first fragment (``cut_short``) is truncated in its comment. The second (``shifted``) has its timestamps
    shifted into earlier columns.
    """
    date_prefix_pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    is_shifted = F.col("order_id").rlike(date_prefix_pattern) | F.col(
        "review_score"
    ).rlike(date_prefix_pattern)
    review_timestamp = F.coalesce("review_creation_date", "review_answer_timestamp")
    is_truncated = (
        F.col("review_comment_message").isNotNull() & review_timestamp.isNull()
    )
    return raw_order_reviews.withColumn(
        "reason", F.when(is_shifted, "shifted").when(is_truncated, "cut_short")
    )
