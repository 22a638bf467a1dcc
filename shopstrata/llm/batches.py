"""Vectorized helpers that process Arrow text batches as flat NumPy arrays, avoiding per-word Python loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text to process at a time. Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 640 << 10


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start`` to ``start + size - 1`` of each range."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype or values.dtype)
    sums[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=dtype
    )
    return sums


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in batches with about ``target_bytes`` bytes of ``text`` each."""
    # Workers are reused across tasks, and their allocators would otherwise retain peak memory from earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric Arrow list array."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    return b"".join(texts.cast(pa.large_binary()).to_numpy(False)), sizes_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts by lowercasing A-Z and splitting on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)
