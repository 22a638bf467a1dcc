"""Find item pairs that co-occur in at least two baskets, without enumerating every pair in every basket.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning", ICDE 2006). Each item's baskets are ordered by size and the item is removed from the largest. Two items
that share two baskets still co-occur in the smaller one, so no pair is lost. A pair's count can miss at most
one basket, which a single lookup verifies. The largest basket overall is pruned entirely, and every other
basket keeps only the items that also appear in a larger one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.scratch import materialize
from shopstrata.session import file_io_parallelism

ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    basket_items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Find item pairs that co-occur in two or more baskets.

    ``basket_items`` (``basket``, ``item``) must be deduplicated and materialized. Returns ``item_a`` < ``item_b``,
    their co-occurrence count ``together``, and the per-item basket counts ``baskets_a`` and ``baskets_b``.
    """
    with_size = _with_basket_size(basket_items)
    item_stats = with_size.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    prefix_items = materialize(
        lookup_join(basket_items, item_stats, "item").filter(
            F.col("basket") != F.col("largest.basket")
        )
    )

    # Of the two items' largest baskets, only the smaller can contain both items.
    a_is_smaller = F.col("a.largest") < F.col("b.largest")
    candidates = (
        _generate_item_pairs(prefix_items, items_per_block)
        .groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.baskets").alias("baskets_a"),
            F.col("b.baskets").alias("baskets_b"),
            F.least("a.largest", "b.largest")["basket"].alias("basket"),
            F.when(a_is_smaller, F.col("b.item"))
            .otherwise(F.col("a.item"))
            .alias("item"),
        )
        .count()
    )
    verified = lookup_join(
        candidates,
        basket_items.withColumn("missed", F.lit(1)),
        ["basket", "item"],
        "left",
    )
    pair_count = F.col("count") + F.coalesce("missed", F.lit(0))
    pairs = verified.select(
        "item_a", "item_b", pair_count.alias("together"), "baskets_a", "baskets_b"
    )
    return pairs.filter(F.col("together") >= 2)


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    return lookup_join(
        basket_items,
        basket_items.groupBy("basket").agg(F.count("*").alias("size")),
        "basket",
    )


def _generate_item_pairs(prefix_items: DataFrame, items_per_block: int) -> DataFrame:
    """Self-join each basket to produce item pairs ``a`` and ``b``. Large baskets are split into blocks that are
    joined pairwise, so no join key produces more than about ``items_per_block`` squared rows.
    """
    with_size = _with_basket_size(prefix_items).filter(F.col("size") > 1)
    num_blocks = F.ceil(F.col("size") / items_per_block)
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    item_struct = F.struct("item", "baskets", "largest")
    left = with_size.select(
        "basket",
        item_block.alias("block_a"),
        all_blocks.alias("block_b"),
        item_struct.alias("a"),
    )
    right = with_size.select(
        "basket",
        all_blocks.alias("block_a"),
        item_block.alias("block_b"),
        item_struct.alias("b"),
    )
    # The join input is small relative to its output, so Spark would otherwise broadcast it or coalesce it to one task.
    join_keys = ["basket", "block_a", "block_b"]
    spark = prefix_items.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), file_io_parallelism(spark)
    )
    left, right = (df.repartition(num_partitions, *join_keys) for df in (left, right))
    return left.join(right.hint("merge"), join_keys).filter(
        F.col("a.item") < F.col("b.item")
    )
