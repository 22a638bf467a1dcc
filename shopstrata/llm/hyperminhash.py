"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The leading bits of a shingle's hash select a register. Each register encodes its minimum hash in 16 bits: the
leading-zero count, and the ten bits after the first set bit. Empty registers are 0.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from shopstrata.llm.batches import Words, hash_strings, sizes_to_offsets, concat_ranges

INDEX_BITS, MANTISSA_BITS = 8, 10
REGISTERS = 1 << INDEX_BITS

# Four registers pack into one 64-bit band, wide enough to avoid collisions even among billions of unrelated texts.
REGISTERS_PER_BAND = 4
BANDS = REGISTERS // REGISTERS_PER_BAND

# Filter margin in standard deviations. Gives a false negative rate of 1 in 100,000 for pairs exactly at the threshold.
_MARGIN_STDDEVS = 4.5
_RANK_BITS = 52
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes: set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. Shorter texts yield one shingle, or none if blank."""
        words = Words.of(texts)
        starts = words.offsets[:-1] + np.arange(len(texts)) * width
        padded = np.zeros(len(words.codes) + (len(texts) + 1) * width, np.uint64)
        padded[concat_ranges(starts, words.sizes)] = hash_strings(words.distinct)[
            words.codes
        ]
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for position in range(width):
            window_hashes += padded[position : position + len(window_hashes)]
            window_hashes ^= window_hashes >> np.uint64(32)
            window_hashes *= _HASH_MULTIPLIER

        sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
        hashes = window_hashes[concat_ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = _run_start_mask(hashes, offsets)
        return cls(hashes[is_run_start], sizes_to_offsets(is_run_start)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.offsets.tolist())
        ]

    def registers(self) -> np.ndarray:
        """Compute the HyperMinHash sketches, as one row of registers per set."""
        register_indices = (self.hashes >> np.uint64(64 - INDEX_BITS)).astype(np.uint16)
        min_positions = np.flatnonzero(_run_start_mask(register_indices, self.offsets))
        remaining_bits = self.hashes[min_positions] << np.uint64(
            INDEX_BITS
        ) >> np.uint64(64 - _RANK_BITS) | np.uint64(1)
        fraction, bit_length = np.frexp(remaining_bits.astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.zeros((len(self.sizes), REGISTERS), np.uint16)
        registers[self.owners[min_positions], register_indices[min_positions]] = (
            _RANK_BITS + 1 - bit_length
        ) << MANTISSA_BITS | mantissa
        return registers

    def intersections(self, other: "ShingleSets") -> np.ndarray:
        """Compute pairwise intersection sizes with the sets in ``other`` by multiplying incidence matrices."""
        common = np.intersect1d(
            _sorted_unique(self.hashes),
            _sorted_unique(other.hashes),
            assume_unique=True,
        )
        sizes = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        chunk_size = max(1, _CELLS_PER_STEP // (1 + sum(sizes.shape)))
        for left, right in zip(
            self._incidence(common, chunk_size),
            other._incidence(common, chunk_size),
            strict=True,
        ):
            sizes += (left @ right.T).astype(np.int64)
        return sizes

    def _incidence(self, shingles: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
        order = np.argsort(self.hashes)
        hashes = self.hashes[order]
        set_indices = self.owners[order]
        for start in range(0, len(shingles), chunk_size):
            columns = shingles[start : start + chunk_size]
            match_starts = np.searchsorted(hashes, columns)
            match_counts = np.searchsorted(hashes, columns, "right") - match_starts
            matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
            matrix[
                set_indices[concat_ranges(match_starts, match_counts)],
                np.repeat(np.arange(len(columns)), match_counts),
            ] = 1
            yield matrix


def compute_lsh_bands(registers: np.ndarray) -> np.ndarray:
    """Return one row of ``BANDS`` LSH band keys per sketch.

    Each empty register copies the first non-empty one in its own fixed random probe order, so short texts match at the
    rate their similarity implies (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
    """
    probe_order = (
        np.random.RandomState(0).random_sample((REGISTERS, REGISTERS)).argsort(axis=0)
    )
    probe_ranks = probe_order.argsort(axis=0).astype(np.uint8)
    register_indices = np.arange(REGISTERS)
    dense = registers.copy()
    for row in np.flatnonzero(registers.any(axis=1) & ~registers.all(axis=1)):
        sketch = registers[row]
        fill_values = sketch[
            probe_order[probe_ranks[sketch.nonzero()].min(axis=0), register_indices]
        ]
        dense[row] = np.where(sketch, sketch, fill_values)
    return dense.view(np.int64)


def min_shared_bands(threshold: float) -> int:
    """Return a probabilistic lower bound on the bands shared by two sets that meet the similarity threshold.

    Densification increases the variance by up to 40% compared with independent bands.
    """
    match_prob = threshold**REGISTERS_PER_BAND
    return max(
        1,
        math.ceil(
            BANDS * match_prob
            - _MARGIN_STDDEVS * math.sqrt(1.4 * BANDS * match_prob * (1 - match_prob))
        ),
    )


def min_jaccard_estimate(threshold: float) -> float:
    """Return a probabilistic lower bound on the Jaccard estimate for two sets that meet the similarity threshold."""
    return (
        threshold
        - _MARGIN_STDDEVS * math.sqrt(threshold * (1 - threshold) / REGISTERS)
        - 4 / REGISTERS
    )


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each left-right sketch pair, correcting for collisions due to compression."""
    chunk_size = max(1, _CELLS_PER_STEP // right.size)
    match_counts = [
        (left[start : start + chunk_size, None] == right).sum(axis=2, dtype=np.int16)
        for start in range(0, len(left), chunk_size)
    ]
    both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    expected_collisions = (
        _leading_zero_probabilities(left_sizes)
        @ _leading_zero_probabilities(right_sizes).T
        * (REGISTERS / 2**MANTISSA_BITS)
    )
    return (
        np.concatenate(match_counts) - both_empty - expected_collisions
    ) / np.maximum(REGISTERS - both_empty - expected_collisions, 0.5)


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a register, for each set size."""
    prob_none_below = np.exp(
        -np.outer(sizes / REGISTERS, 0.5 ** np.arange(_RANK_BITS + 1))
    )
    return np.diff(prob_none_below, axis=1).astype(np.float32)


def _run_start_mask(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return is_run_start[:-1]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_run_start_mask(sorted_values, np.zeros(1, np.int64))]
