"""Detect benchmark contamination in documents using only DataFrame operations.

Each document is split into sliding windows, sized to match the benchmark items, and each window is fingerprinted with
a SimHash of its bigrams. Items are indexed at the largest window size that fits and at half that size, which is more
robust to edits. A document window within the Hamming radius of an indexed window gives a candidate start position for
the item. The candidate span is then verified against the item by exact shingle matching.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import simhash
from shopstrata.llm.documents import (
    DOCUMENT_KEY,
    MAX_BROADCAST_ROWS,
    key_columns,
    select_keyed_texts,
    materialize_for_join,
    sanitized_text,
    exclude_documents,
)
from shopstrata.operators.joins import join_null_safe, lookup_join, union_all
from shopstrata.scratch import materialize

SHINGLE_WORDS = 5

# Window sizes in bigrams, corresponding to 4, 8, 16 and 32 words.
WINDOW_WIDTHS = (3, 7, 15, 31)

# Items are indexed at every word offset, so documents only need a window at every second offset.
_STRIDE = 2


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. A span leaks an item if it covers at least ``threshold`` of the item's shingle weight.

    Shingles are IDF-weighted by ``log(1 + items / items containing it)``, which down-weights common wording.
    Spans are verified where fingerprints are within Hamming distance ``radius``; ``blocks`` only trades index size
    against selectivity. The index is broadcast in chunks of about ``index_rows`` rows, with one corpus pass per chunk.
    If that would exceed ``max_passes``, a single pass shuffles the fingerprints instead, with identical results.
    """

    threshold: float = 0.8
    radius: int = 5
    blocks: int = 3
    index_rows: int = MAX_BROADCAST_ROWS
    max_passes: int = 6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.radius >= 0 and 2 <= self.blocks <= 64
        ):
            raise ValueError(
                "The threshold must be a positive share, the radius not negative, and blocks 2 to 64."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``item_id``, and the ``similarity`` and ``first_word`` of the best span, with
    ties going to the earliest. Words are case-insensitive runs of letters and digits, so punctuation and line breaks
    cannot mask a leak. An item under five words only matches a document of exactly those words. Null and empty
    texts on either side never match. Duplicate rows count once, null ids are preserved, extra columns are
    ignored, and an empty input on either side returns no rows.
    """
    tokenized_items = benchmark.select(
        "item_id", sanitized_text().alias("text")
    ).transform(_with_words)
    tokenized_items = materialize(
        tokenized_items.select(
            "item_id", F.xxhash64("words").alias("item"), "words"
        ).distinct()
    )
    items = (
        tokenized_items.filter(F.size("words") > 0).select("item", "words").distinct()
    )
    texts = select_keyed_texts(docs)
    candidates = _find_candidates(texts, items, config)

    candidate_texts = join_null_safe(
        texts,
        materialize_for_join(candidates.select(DOCUMENT_KEY).distinct()),
        DOCUMENT_KEY,
        "left_semi",
    )
    candidates_with_words = join_null_safe(
        candidates, _with_words(candidate_texts.distinct()), DOCUMENT_KEY, "inner"
    )
    # Pad the span on both sides, since inserted or deleted words shift the item's position.
    padding = F.ceil(F.col("item_words") * (1 - config.threshold) / 2).cast("int")
    span_start = F.greatest(F.col("first_word") - padding, F.lit(0))
    span_words = F.slice(
        "words",
        span_start + 1,
        F.col("first_word") + F.col("item_words") + padding - span_start,
    )
    spans = candidates_with_words.select(
        *DOCUMENT_KEY, "item", "first_word", span_words.alias("words")
    )
    shingles = spans.select(
        *DOCUMENT_KEY, "item", "first_word", F.explode(_shingles()).alias("shingle")
    )
    matches_by_span = lookup_join(
        shingles, _compute_shingle_weights(items), ["item", "shingle"]
    ).groupBy(*DOCUMENT_KEY, "item", "first_word")
    scored_spans = matches_by_span.agg(
        (F.sum("weight") / F.max("item_weight")).alias("similarity")
    )

    best_spans = (
        scored_spans.filter(F.col("similarity") >= config.threshold)
        .groupBy(*DOCUMENT_KEY, "item")
        .agg(
            F.max("similarity").alias("similarity"),
            F.greatest(
                F.min_by("first_word", F.struct(-F.col("similarity"), "first_word")),
                F.lit(0),
            ).alias("first_word"),
        )
    )
    return lookup_join(best_spans, tokenized_items.drop("words"), "item").select(
        *DOCUMENT_KEY, "item_id", "similarity", "first_word"
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` leaked and max ``similarity`` (0 if none)."""
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy(DOCUMENT_KEY)
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = join_null_safe(
        docs.select(*key_columns()), summary, DOCUMENT_KEY, "left"
    ).fillna(0, ["n_items", "similarity"])
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows that leak any benchmark item, leaving all columns unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``. Pad texts of 1-4 words to one shingle with a token built from those words."""
    words = F.col("words")
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(F.upper("text"), F.lit(r"[\p{LD}\p{M}]++"), 0)
    ).drop("text")
    padding = F.array_repeat(
        F.concat(F.lit("#"), F.array_join(words, "#")), SHINGLE_WORDS - F.size(words)
    )
    is_short = F.size(words).between(1, SHINGLE_WORDS - 1)
    return tokenized.withColumn(
        "words", F.when(is_short, F.concat(words, padding)).otherwise(words)
    )


def _bigram_features() -> Column:
    bigram_hashes = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda word, next_word: F.xxhash64(word, next_word),
    )
    return F.slice(bigram_hashes, 1, F.greatest(F.size("words") - 1, F.lit(0))).alias(
        "features"
    )


def _shingles() -> Column:
    def build_shingle(start: Column) -> Column:
        return F.concat_ws(
            " ", *[F.get("words", start + offset) for offset in range(SHINGLE_WORDS)]
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    return F.array_distinct(F.transform(starts, build_shingle))


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return ``item``, ``shingle``, ``weight`` and the total ``item_weight``. Integer weights keep sums exact."""
    shingles = items.select("item", F.explode(_shingles()).alias("shingle"))
    weight = (
        F.round(1000 * F.log1p(items.count() / F.count("*")))
        .cast("long")
        .alias("weight")
    )
    weighted = lookup_join(shingles, shingles.groupBy("shingle").agg(weight), "shingle")
    by_item = weighted.groupBy("item").agg(
        F.sum("weight").alias("item_weight"),
        F.collect_list(F.struct("shingle", "weight")).alias("shingles"),
    )
    return by_item.select("item", "item_weight", F.inline("shingles"))


def _find_candidates(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return candidate matches: document key, ``item``, its length ``item_words`` and start offset ``first_word``."""
    item_features = items.select(
        "item", F.size("words").alias("item_words"), _bigram_features()
    )
    width = F.col("width")
    max_width = F.col("item_words") - _STRIDE
    is_top_two_width = (width <= max_width) & (
        4 * width + 3 > F.least(max_width, F.lit(max(WINDOW_WIDTHS)))
    )
    item_windows = materialize(
        simhash.compute_window_fingerprints(item_features, WINDOW_WIDTHS, 1).filter(
            is_top_two_width
        )
    )
    n_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    n_keys = (
        n_windows
        * config.blocks
        * len(simhash.bit_flip_masks(config.blocks, config.radius))
    )
    n_chunks = max(1, math.ceil(n_keys / config.index_rows))

    doc_features = _with_words(texts).select(*DOCUMENT_KEY, _bigram_features())
    doc_windows = simhash.compute_window_fingerprints(
        doc_features, widths or WINDOW_WIDTHS[-1:], _STRIDE
    )
    probes = simhash.with_block_keys(doc_windows, config.blocks)

    def match_windows(index_windows: DataFrame, join_hint: str) -> DataFrame:
        index = simhash.with_probe_keys(
            index_windows, config.blocks, config.radius
        ).select(
            "key",
            "item",
            "item_words",
            F.col("position").alias("offset"),
            F.col("fingerprint").alias("target"),
        )
        matches = probes.join(index.hint(join_hint), "key").filter(
            f"bit_count(fingerprint ^ target) <= {config.radius}"
        )
        first_word = (F.col("position") - F.col("offset")).alias("first_word")
        return materialize(
            matches.select(*DOCUMENT_KEY, "item", "item_words", first_word).distinct()
        )

    if n_chunks > config.max_passes:
        # Both sides come directly from a shuffle, so Spark can split partitions skewed by widely shared passages.
        return match_windows(item_windows.repartition(n_chunks), "merge")
    chunk_id = F.pmod(F.xxhash64("item", "position", "width"), F.lit(n_chunks))
    return union_all(
        match_windows(item_windows.filter(chunk_id == chunk), "broadcast")
        for chunk in range(n_chunks)
    ).distinct()
