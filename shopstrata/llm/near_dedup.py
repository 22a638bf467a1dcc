"""Near-duplicate detection using LSH on HyperMinHash sketches, verified against the full shingle sets.

No step enumerates all pairs in a bucket or caps the bucket size:

1. Documents with identical shingle sets are collapsed into one node.
2. Similar nodes share many bands, so each node can skip its few largest buckets, which is where passages common to
   many documents end up. The most central node of a bucket is its pivot, and all buckets with the same pivot form
   one neighbourhood.
3. Each node is compared with its most central pivot, which resolves a group of near duplicates in linear time.
4. If a neighbourhood still contains several groups, nodes outside the largest are compared with all its members.
   This runs in tiles of bounded size, each of which returns only a spanning forest of the edges it verifies.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import hyperminhash
from shopstrata.llm.batches import to_list_array, from_list_array, rebatch_by_text_size
from shopstrata.llm.documents import (
    DOCUMENT_KEY,
    filter_documents,
    select_keyed_texts,
    materialize_for_join,
)
from shopstrata.llm.hyperminhash import BANDS, ShingleSets
from shopstrata.operators.components import connected_components
from shopstrata.operators.joins import join_null_safe, lookup_join
from shopstrata.scratch import materialize

# Below this threshold, similar sets are no longer guaranteed to share a band.
MIN_THRESHOLD = 0.7

# Per-node overhead, in shingles, used when sizing blocks. This also bounds the number of nodes per block.
_NODE_WEIGHT = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``.

    A tile holds two blocks of about ``block_shingles`` shingles each. The block size does not affect results.
    """

    threshold: float = 0.8
    words: int = 5
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not MIN_THRESHOLD <= self.threshold <= 1 or self.words < 1:
            raise ValueError(
                f"The threshold must lie between {MIN_THRESHOLD} and 1, and a shingle have a word."
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates into connected components. Words are split on ASCII whitespace, with A-Z lower-cased.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the group's smallest id, nulls last) and
    ``kept`` for every row. A text shorter than the shingle size becomes a single shingle. A null, empty or blank text
    has no shingles and matches nothing. Rows with the same id and text get the same result. Empty input returns no
    rows, and extra columns are ignored.
    """
    sketches = materialize(
        _compute_sketches(select_keyed_texts(docs), config).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    sort_keys = [F.col("doc_id").isNull().alias("no_id"), *DOCUMENT_KEY]
    first_row = F.min(F.struct(*sort_keys, "node", "n_shingles", "bands")).alias("row")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_row)
        .select("digest", "row.*")
    )

    neighbours = materialize(_build_neighbourhoods(nodes, config))
    candidates = materialize_for_join(
        nodes.join(neighbours, "node", "left_semi").select(
            *DOCUMENT_KEY, "node", "digest"
        )
    )
    shingle_sets = materialize(
        _compute_shingles(
            join_null_safe(select_keyed_texts(docs), candidates, DOCUMENT_KEY, "inner"),
            config,
        )
    )
    grouped = _assign_groups(neighbours, shingle_sets, config).join(candidates, "node")
    canonical_docs = grouped.groupBy("group").agg(
        F.min(F.struct(*sort_keys)).alias("keeper")
    )
    by_digest = lookup_join(grouped, canonical_docs, "group").select("digest", "keeper")
    canonical_key = F.coalesce("keeper", F.struct(*sort_keys)).alias("keeper")
    canonical_lookup = lookup_join(nodes, by_digest, "digest", "left").select(
        "digest", canonical_key
    )

    rows = lookup_join(sketches, canonical_lookup, "digest", "left").withColumn(
        "keeper", canonical_key
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_hash") == F.col("keeper.text_hash")
    )
    return rows.select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns unchanged."""
    return filter_documents(docs, lambda df: find_near_duplicates(df, config))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = ShingleSets.of(batch["text"], config.words)
            bands = to_list_array(
                hyperminhash.compute_lsh_bands(shingle_sets.registers()).ravel(),
                np.arange(len(batch) + 1) * BANDS,
            )
            columns = {
                "n_shingles": shingle_sets.sizes,
                "digest": pa.array(shingle_sets.digests(), pa.binary()),
                "bands": bands,
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY} | columns
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>",
    )


def _compute_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = ShingleSets.of(batch["text"], config.words)
            yield batch.select(["node"]).append_column(
                "shingles",
                to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.offsets),
            )

    return (
        texts.select("node", "text")
        .distinct()
        .mapInArrow(shingle_batches, "node long, shingles array<long>")
    )


def _build_neighbourhoods(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``pivot``, its ``centrality``, and the ``node`` and ``n_shingles`` of each member, including the pivot.

    Uses prefix filtering: all nodes rank buckets in the same order, so two nodes that share ``k`` buckets both retain
    the smallest of those after dropping their ``k - 1`` largest buckets.
    """
    banded = nodes.select("node", "n_shingles", F.posexplode("bands"))
    banded = banded.select(
        "node", "n_shingles", F.xxhash64("pos", "col").alias("bucket")
    )
    bucket_sizes = (
        banded.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    node_buckets = (
        lookup_join(banded, bucket_sizes, "bucket")
        .groupBy("node", "n_shingles")
        .agg(
            F.sum("crowd").alias("centrality"),
            F.sort_array(F.collect_list(F.struct("crowd", "bucket"))).alias("buckets"),
        )
    )
    prefix_length = (
        F.size("buckets") - hyperminhash.min_shared_bands(config.threshold) + 1
    )
    member = F.struct("centrality", "node", "n_shingles").alias("member")
    members = node_buckets.filter(prefix_length > 0).select(
        member, F.explode(F.slice("buckets.bucket", 1, prefix_length)).alias("bucket")
    )
    members = materialize(members)
    pivots = members.groupBy("bucket").agg(
        F.max("member").alias("pivot"), F.count("*").alias("crowd")
    )
    return (
        lookup_join(members, pivots.filter("crowd > 1"), "bucket")
        .select(
            F.col("pivot.node").alias("pivot"),
            "pivot.centrality",
            "member.node",
            "member.n_shingles",
        )
        .distinct()
    )


def _assign_groups(
    neighbours: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that has neighbours."""
    best_pivots = neighbours.groupBy("node").agg(
        F.max_by("pivot", F.struct("centrality", "pivot")).alias("best")
    )
    is_pivot = F.col("node") == F.col("pivot")
    pivot_pairs = lookup_join(neighbours, best_pivots, "node").filter(
        is_pivot | (F.col("pivot") == F.col("best"))
    )
    pivot_pairs = pivot_pairs.withColumns({"group": F.col("node"), "open": is_pivot})
    pivot_matches = materialize(
        _verify_candidates(pivot_pairs, shingle_sets, config)
    ).withColumnRenamed("neighbour", "group")

    members = lookup_join(neighbours, pivot_matches, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    group_sizes = members.groupBy("pivot", "group").count()
    largest_groups = group_sizes.groupBy("pivot").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest")
    )
    members = materialize(
        lookup_join(members, largest_groups, "pivot").withColumn(
            "open", F.col("group") != F.col("largest")
        )
    )
    components = connected_components(
        _verify_candidates(members, shingle_sets, config)
    ).withColumnRenamed("node", "group")
    groups = lookup_join(
        members.select("node", "group").distinct(), components, "group", "left"
    )
    return groups.select("node", F.coalesce("component", "group").alias("group"))


def _verify_candidates(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between groups by comparing each member flagged ``open`` with all members sharing its ``pivot``.

    Open members are hashed into a neighbourhood's first blocks and the other members into the remaining ones. A tile
    pairs an open block with any block.
    """
    weight = (F.col("n_shingles") + _NODE_WEIGHT) / config.block_shingles
    is_open = F.col("open")
    block_counts = members.groupBy("pivot").agg(
        F.count_if(is_open).alias("n_open"),
        F.ceil(F.sum(F.when(is_open, F.least(weight, F.lit(1))).otherwise(0))).alias(
            "open_blocks"
        ),
        F.ceil(F.sum(F.when(is_open, 0).otherwise(F.least(weight, F.lit(1))))).alias(
            "other_blocks"
        ),
    )
    block_counts = block_counts.filter("n_open > 1 OR n_open = 1 AND other_blocks > 0")
    node_hash = F.xxhash64("node")
    open_blocks = F.col("open_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(is_open, F.pmod(node_hash, open_blocks)).otherwise(
        open_blocks + F.pmod(node_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), open_blocks + F.when(is_open, other_blocks).otherwise(0) - 1
    )
    replicated = lookup_join(members, block_counts, "pivot").select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    tiles = replicated.filter("block <> partner OR n_open > 1").select(
        "pivot",
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
        "block",
        "node",
        "group",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            list(_build_spanning_forest(*_find_similar_groups(tile, config.threshold))),
            ["node", "neighbour"],
        )

    return (
        tiles.join(shingle_sets, "node")
        .groupBy("pivot", "left", "right")
        .applyInArrow(verify_tile, "node long, neighbour long")
    )


def _find_similar_groups(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group ids of each matching pair in a tile. Only sets passing the sketch prefilter are intersected."""
    hashes, offsets = from_list_array(tile["shingles"])
    shingle_sets = ShingleSets(hashes.view(np.uint64), offsets)
    groups = tile["group"].to_numpy()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("left", "right")
    )
    if not len(left) or not len(right):
        return groups[:0], groups[:0]
    registers = shingle_sets.registers()
    sizes = shingle_sets.sizes
    estimates = hyperminhash.estimate_jaccard(
        registers[left], sizes[left], registers[right], sizes[right]
    )
    is_candidate = (estimates >= hyperminhash.min_jaccard_estimate(threshold)) & (
        groups[left, None] != groups[right]
    )
    if not is_candidate.any():
        return groups[:0], groups[:0]

    left = left[is_candidate.any(axis=1)]
    right = right[is_candidate.any(axis=0)]
    intersection = shingle_sets.take(left).intersections(shingle_sets.take(right))
    ratio = Fraction(threshold).limit_denominator(10**6)
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(
        intersection * ratio.denominator >= union * ratio.numerator
    )
    return groups[left[rows]], groups[right[columns]]


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an edge list and the roots of their trees. A root is always a left endpoint."""
    endpoints = np.concatenate([left, right])
    _, first_indices, codes = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    node_ids = endpoints[np.sort(first_indices)]
    edges = first_indices.argsort().argsort()[codes].reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root = node_ids != node_ids[roots]
    return node_ids[non_root], node_ids[roots][non_root]
