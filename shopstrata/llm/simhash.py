"""Sliding-window SimHash fingerprints and multi-index Hamming join keys, built from native Spark expressions.

Each fingerprint bit is the majority of that bit over the window's 64-bit features (Charikar, "Similarity estimation
techniques from rounding algorithms", 2002). A tree of full adders counts all 64 bits at once. With ``2 ** k - 1``
features, the majority is the count's highest bit, and the tree of a wide window contains those of the narrower ones.

Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // n_blocks`` bits in at least one block
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). An equi-join of
:func:`with_block_keys` and :func:`with_probe_keys` therefore finds every such pair.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_window_fingerprints(
    df: DataFrame, widths: Sequence[int], stride: int
) -> DataFrame:
    """Explode the ``features`` array into one row per window, with its ``position``, ``width`` and ``fingerprint``.

    Each width must be one less than a power of two. Windows start at multiples of ``stride``.
    """
    passthrough_cols = [col_name for col_name in df.columns if col_name != "features"]
    last_start = F.greatest(F.size("features") - min(widths), F.lit(0))
    df = df.withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    adder_tree = _AdderTree()
    adder_tree.count(0, max(widths))
    # Use one projection per layer, so that each intermediate column is computed once rather than once per use.
    for layer in sorted(adder_tree.layers):
        df = df.selectExpr("*", *adder_tree.layers[layer])
    cases = " ".join(
        f"WHEN {width} THEN {adder_tree.majorities[width]}" for width in widths
    )
    df = df.withColumn("width", F.explode(F.lit(sorted(widths)))).filter(
        "position + width <= size(features)"
    )
    return df.select(
        *passthrough_cols,
        "position",
        "width",
        F.expr(f"CASE width {cases} ELSE 0L END").alias("fingerprint"),
    )


def with_block_keys(windows_df: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per window and block, with a join ``key`` packing the width, block index and block bits."""
    block_bits = _block_bits(n_blocks)
    block_value = f"shiftrightunsigned(fingerprint, block * {block_bits}) & {(1 << block_bits) - 1}L"
    key = F.expr(
        f"shiftleft(CAST(width * {n_blocks} + block AS LONG), {block_bits}) | ({block_value})"
    )
    return (
        windows_df.withColumn("block", F.explode(F.lit(list(range(n_blocks)))))
        .withColumn("key", key)
        .drop("block")
    )


def with_probe_keys(windows_df: DataFrame, n_blocks: int, radius: int) -> DataFrame:
    """Return one row per window and ``key`` within Hamming distance ``radius // n_blocks`` of one of its block keys."""
    probes_df = with_block_keys(windows_df, n_blocks).withColumn(
        "flip", F.explode(F.lit(bit_flip_masks(n_blocks, radius)))
    )
    return probes_df.withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def bit_flip_masks(n_blocks: int, radius: int) -> list[int]:
    """Return all block-sized bitmasks with at most ``radius // n_blocks`` bits set."""
    bit_masks = [1 << bit for bit in range(_block_bits(n_blocks))]
    return [
        sum(subset)
        for n_flips in range(radius // n_blocks + 1)
        for subset in combinations(bit_masks, n_flips)
    ]


def _block_bits(n_blocks: int) -> int:
    return 64 // n_blocks


class _AdderTree:
    """Builds the SQL expressions, grouped by layer, that count set bits in the features starting at ``position``."""

    def __init__(self) -> None:
        self.layers: dict[int, list[str]] = defaultdict(list)
        self.majorities: dict[int, str] = {}
        self._layer_of: dict[str, int] = {}

    def count(self, start: int, width: int) -> list[str]:
        """Return the columns holding the bit-sliced count over a range of features, least significant bit first."""
        if not width:
            return []
        half, sum_bits = width // 2, []
        carry = self._wire(
            f"coalesce(get(features, position + {start + width - 1}), 0L)"
        )
        for a, b in zip(
            self.count(start, half), self.count(start + half, half), strict=True
        ):
            sum_bits.append(self._wire(f"{a} ^ {b} ^ {carry}", a, b, carry))
            carry = self._wire(f"({a} & {b}) | ({carry} & ({a} | {b}))", a, b, carry)
        if start == 0:
            self.majorities[width] = carry
        return [*sum_bits, carry]

    def _wire(self, expression: str, *input_cols: str) -> str:
        col_name = f"wire_{len(self._layer_of)}"
        self._layer_of[col_name] = layer = 1 + max(
            (self._layer_of[input_col] for input_col in input_cols), default=0
        )
        self.layers[layer].append(f"{expression} AS {col_name}")
        return col_name
