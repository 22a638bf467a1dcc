"""Bloom filter prefiltering, so that only candidate rows need to be shuffled.

A first pass over truncated key hashes finds the candidate keys. A fixed-size Bloom filter then flags their rows. It
has no false negatives. False positives increase as it fills up, which costs time but does not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import named

KEY_HASH = "_key_hash"

# Each hash selects one of the filter's 2^20 words and three of that word's 64 bits.
_WORD_BITS = 20
_BIT_INDEX_SHIFTS = (0, 6, 12)
_TOTAL_INDEX_BITS = 6 * len(_BIT_INDEX_SHIFTS)


def key_hash(keys: Sequence[str]) -> Column:
    """Return the ``_key_hash`` column. Equal keys, including nulls, have the same hash; collisions are rare."""
    return F.shiftrightunsigned(
        F.xxhash64(*map(named, keys)), 64 - _WORD_BITS - _TOTAL_INDEX_BITS
    ).alias(KEY_HASH)


def mark_candidates(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row whose :func:`key_hash` is in ``hashes``, with possible false positives.

    ``rows`` is not shuffled, and the broadcast size is bounded by the number of words, not the number of hashes.
    """
    word_index = F.shiftright(KEY_HASH, _TOTAL_INDEX_BITS)
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({KEY_HASH}, {shift}) & 63))"
            for shift in _BIT_INDEX_SHIFTS
        )
    )
    bloom_df = hashes.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(mask).alias("_sieve_bits")
    )
    joined = rows.select("*", key_hash(keys)).join(
        F.broadcast(bloom_df), word_index == F.col("_sieve_word"), "left"
    )
    marked = joined.withColumn(
        flag_col, F.col("_sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    )
    return marked.drop(KEY_HASH, "_sieve_word", "_sieve_bits")


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates and non-candidates using :func:`mark_candidates`."""
    marked = mark_candidates(rows, keys, hashes, "_is_candidate")
    is_candidate = F.col("_is_candidate")
    return marked.filter(is_candidate).drop("_is_candidate"), marked.filter(
        ~is_candidate
    ).drop("_is_candidate")
