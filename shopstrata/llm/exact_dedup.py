"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

The directory maps a text's hash prefix to a bucket (Fagin et al., "Extendible hashing", 1979). A bucket over capacity
is split on the next bit, and the directory doubles whenever a bucket's local depth exceeds the global depth.
Duplicates of one text cannot be split, so their bucket gets overflow pages instead. Each page is handled by one task,
which resolves hash collisions by chaining and byte comparison, so results never depend on the hash function.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.llm.documents import DOCUMENT_KEY, filter_documents, select_keyed_texts
from shopstrata.operators.joins import lookup_join
from shopstrata.scratch import materialize, new_scratch_path

PAGE_BYTES = 32 << 20

# The directory has at most 2 ** MAX_DEPTH slots of three numbers, so it can always be broadcast.
MAX_DEPTH = 22

# How many levels beyond the average depth a skewed bucket is split before it gets overflow pages.
_EXTRA_DEPTH = 4
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored as two Parquet tables in ``folder``. Another job can open it with the same ``hasher``."""

    spark: SparkSession
    folder: str
    hasher: Callable[[Column], Column] = F.xxhash64

    @property
    def directory(self) -> DataFrame:
        """One row per ``slot``, with its bucket's local ``depth``, ``first_page`` and ``n_pages``."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    @property
    def pages(self) -> DataFrame:
        """One row per indexed row. ``hash`` and ``entry`` identify a text in a page; one such row stores the bytes."""
        return self.spark.read.parquet(f"{self.folder}/pages")

    def build(self, docs: DataFrame, page_bytes: int = PAGE_BYTES) -> "HashIndex":
        """Index all rows into ``folder``, which must be unused. Texts are shuffled once, to partition them by page."""
        records = self._records(docs)
        _build_hash_directory(records, page_bytes).write.parquet(
            f"{self.folder}/directory"
        )
        n_pages = self.directory.agg(
            F.max(F.col("first_page") + F.col("n_pages"))
        ).first()[0]
        page_salt = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), "n_pages")
        paged_records = self._with_buckets(records).withColumn(
            "page", (F.col("first_page") + page_salt).cast("int")
        )

        chain_window = Window.partitionBy("page", "hash").orderBy("bytes")
        entries = paged_records.repartitionById(n_pages, "page").select(
            *DOCUMENT_KEY,
            "n_chars",
            "hash",
            (
                F.shiftleft(F.col("page").cast("long"), 32)
                + F.dense_rank().over(chain_window)
            ).alias("entry"),
            (F.col("n_pages") > 1).alias("overflows"),
            F.when(
                F.row_number().over(chain_window) == F.rank().over(chain_window),
                F.col("bytes"),
            ).alias("bytes"),
        )
        entries.withColumn("text_sha256", F.sha2("bytes", 256)).write.parquet(
            f"{self.folder}/pages"
        )
        return self

    def groups(self) -> DataFrame:
        """Return the deduplication result for each indexed row; see :func:`find_exact_duplicates`."""
        pages = self.pages
        overflow_entries = pages.filter(
            F.col("overflows") & F.col("bytes").isNotNull()
        ).select("hash", "entry", "bytes")
        first_entries = overflow_entries.groupBy("hash", "bytes").agg(
            F.min("entry").alias("first_entry")
        )
        entry_mapping = lookup_join(
            overflow_entries, first_entries, ["hash", "bytes"]
        ).drop("bytes")
        rows = lookup_join(
            pages.drop("bytes"), entry_mapping, ["hash", "entry"], "left"
        )
        rows = rows.withColumn("entry", F.coalesce("first_entry", "entry"))

        keep_priority = F.struct(
            -F.col("n_chars"), F.col("doc_id").isNull(), *DOCUMENT_KEY
        )
        groups = rows.groupBy("hash", "entry").agg(
            F.min(keep_priority).alias("keeper"),
            F.count("*").alias("group_size"),
            F.max("text_sha256").alias("text_sha256"),
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
            F.col("text_hash") == F.col("keeper.text_hash")
        )
        return lookup_join(rows.drop("text_sha256"), groups, ["hash", "entry"]).select(
            *DOCUMENT_KEY,
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return the keys of rows in ``docs``, such as a new crawl, whose text is already indexed."""
        indexed_texts = self.pages.filter(F.col("bytes").isNotNull()).select(
            "hash", "bytes"
        )
        return (
            self._records(docs)
            .join(indexed_texts, ["hash", "bytes"], "left_semi")
            .select(DOCUMENT_KEY)
        )

    def _records(self, docs: DataFrame) -> DataFrame:
        normalized = F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").cast("binary")
        records = select_keyed_texts(docs).select(
            *DOCUMENT_KEY, F.length("text").alias("n_chars"), normalized.alias("bytes")
        )
        # A non-nullable hash stops Spark from adding a null filter that would normalize every text again.
        return records.withColumn(
            "hash", F.coalesce(self.hasher(F.col("bytes")).cast("long"), F.lit(0))
        )

    def _with_buckets(self, records: DataFrame) -> DataFrame:
        directory = self.directory
        global_depth = directory.count().bit_length() - 1
        return records.withColumn("slot", _hash_prefix(global_depth)).join(
            F.broadcast(directory.drop("depth")), "slot"
        )


def find_exact_duplicates(docs: DataFrame, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """Group rows whose texts are identical after removing all ASCII whitespace.

    Returns ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalized
    text for every row. Each group keeps the row with the most code points, breaking ties by smallest id, nulls
    last. Null, empty and blank texts form one group. Rows with the same id and text each count toward
    ``group_size`` and get the same result. Empty input returns no rows, and extra columns are ignored.
    """
    spark = docs.sparkSession
    return (
        HashIndex(spark, new_scratch_path(spark, "hash-index"))
        .build(docs, page_bytes)
        .groups()
    )


def drop_exact_duplicates(docs: DataFrame, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """Keep exactly one row per duplicate group, leaving all columns unchanged."""
    return filter_documents(docs, lambda df: find_exact_duplicates(df, page_bytes))


def _hash_prefix(depth: int) -> Column:
    return F.shiftright(F.shiftrightunsigned("hash", 64 - MAX_DEPTH), MAX_DEPTH - depth)


def _build_hash_directory(records: DataFrame, page_bytes: int) -> DataFrame:
    """Bulk-build the directory from the bytes per hash prefix. Equivalent to inserting the records one by one.

    Prefixes are encoded with a leading 1 bit, so the root is 1 and the children of ``p`` are ``2p`` and ``2p + 1``.
    """
    load = F.sum(F.octet_length("bytes") + _ENTRY_BYTES).alias("load")
    leaf_loads = materialize(
        records.groupBy(
            (_hash_prefix(MAX_DEPTH) + (1 << MAX_DEPTH)).alias("prefix")
        ).agg(load)
    )
    total_bytes = leaf_loads.agg(F.sum("load")).first()[0] or 0
    depth_limit = min(
        MAX_DEPTH, math.ceil(total_bytes / page_bytes).bit_length() + _EXTRA_DEPTH
    )

    # Include each prefix's sibling, since a split may leave a bucket empty.
    prefixes = [
        F.shiftright("prefix", MAX_DEPTH - depth) for depth in range(1, depth_limit + 1)
    ]
    prefix_loads = leaf_loads.select(
        F.explode(F.array(*prefixes)).alias("prefix"), "load"
    )
    child_loads = [
        F.sum(F.when(F.col("prefix") % 2 == bit, F.col("load")).otherwise(0))
        for bit in (0, 1)
    ]
    parents = prefix_loads.groupBy(F.shiftright("prefix", 1).alias("parent")).agg(
        F.array(*child_loads).alias("loads")
    )
    split_parents = parents.filter(F.col("loads")[0] + F.col("loads")[1] > page_bytes)
    children = split_parents.select(
        "parent", F.posexplode("loads").alias("bit", "load")
    ).selectExpr("2 * parent + bit", "load")
    root = (
        records.sparkSession.range(1, 2, numPartitions=1)
        .toDF("prefix")
        .withColumn("load", F.lit(total_bytes))
    )
    nodes = root.union(children).withColumn("depth", F.length(F.bin("prefix")) - 1)
    buckets = nodes.filter(
        (F.col("load") <= page_bytes) | (F.col("depth") == depth_limit)
    )

    # These unpartitioned windows process one row per bucket, so their input is bounded by the directory size.
    n_pages = F.greatest(F.ceil(F.col("load") / page_bytes), F.lit(1))
    bucket_layout = buckets.select(
        "depth",
        F.expr("prefix - shiftleft(1L, depth)").alias("bits"),
        (F.max("depth").over(Window.partitionBy()) - F.col("depth")).alias("doublings"),
        (F.sum(n_pages).over(Window.orderBy("prefix")) - n_pages).alias("first_page"),
        n_pages.alias("n_pages"),
    )
    slots = F.expr(
        "sequence(shiftleft(bits, doublings), shiftleft(bits + 1, doublings) - 1)"
    )
    return bucket_layout.select(
        F.explode(slots).alias("slot"), "depth", "first_page", "n_pages"
    )
