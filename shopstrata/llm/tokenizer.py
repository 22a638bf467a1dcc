"""A byte-level BPE vocabulary file, compiled into two transducers: one cuts text into pieces, one encodes those."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopstrata.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from shopstrata.llm.merger import MAX_STATES, BpeMerger
from shopstrata.llm.splitter import END_BYTE, SPECIAL_BYTE, PreTokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Safe split points: both transducers reset after a match, regardless of their previous state.
_CHUNK_BOUNDARY_PATTERN = re.compile(rb"[!-~](?=[ \n])|" + END_BYTE)


def get_default_vocabulary_path() -> str:
    """Return the path to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@dataclass(frozen=True)
class _Pieces:
    """A dictionary-encoded text chunk. ``codes`` indexes the distinct pieces, which the other fields describe."""

    codes: np.ndarray
    ends_text: np.ndarray
    token_counts: np.ndarray
    byte_offsets: np.ndarray
    last_tokens: np.ndarray


class CompiledTokenizer:
    """Matches ``tokenizers.Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A special token's literal string in a text is encoded as that token. Raises ``ValueError`` if the file is not
    plain byte-level BPE with the standard split pattern.
    """

    def __init__(self, path: str, max_states: int = MAX_STATES) -> None:
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        if not _is_plain_byte_level(description):
            raise ValueError(
                f"Only plain byte-level BPE can be compiled, and {path} is something else."
            )
        model = description["model"]
        alphabet = _byte_alphabet()
        token_bytes = {
            text: bytes(map(alphabet.get, text))
            for text in model["vocab"]
            if alphabet.keys() >= set(text)
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        token_ids = {data: model["vocab"][text] for text, data in token_bytes.items()}
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(
            token_ids,
            [(token_bytes[left], token_bytes[right]) for left, right in merge_pairs],
            max_states,
        )
        self._special_ids = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(map(re.escape, longest_first)) or SPECIAL_BYTE
        )
        self._special_marker = token_ids[SPECIAL_BYTE]
        self._end_marker = token_ids[END_BYTE]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text by summing the counts on its transducer transitions."""
        totals, running_total = [[0]], 0
        for pieces in self._transduce(_join_texts(texts)):
            cumulative_counts = running_total + np.cumsum(
                pieces.token_counts[pieces.codes]
            )
            totals.append(cumulative_counts[pieces.ends_text[pieces.codes]])
            running_total = cumulative_counts[-1]
        return np.diff(np.concatenate(totals)) - 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offset into them."""
        stream = _join_texts(texts)
        ids = np.concatenate(
            [np.empty(0, "<u4"), *map(self._ids, self._transduce(stream))]
        )
        end_positions = np.flatnonzero(ids == self._end_marker)
        ids[ids == self._special_marker] = [
            self._special_ids[text] for text in self._special.findall(stream)
        ]
        ids[end_positions] = end_id
        return ids, np.concatenate([[0], end_positions + 1])

    def _transduce(self, stream: bytes) -> Iterator[_Pieces]:
        stream = self._special.sub(SPECIAL_BYTE, stream)
        start = 0
        while start < len(stream):
            stop = _CHUNK_BOUNDARY_PATTERN.search(
                stream, min(start + SLICE_BYTES, len(stream) - 1)
            ).end()
            chunk, start = stream[start:stop], stop
            bounds = np.append(self._splitter.piece_starts(chunk), len(chunk))
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(chunk)]
            pieces = pa.Array.from_buffers(
                pa.large_binary(), len(bounds) - 1, buffers
            ).dictionary_encode()
            offsets = np.frombuffer(
                pieces.dictionary.buffers()[1], np.int64, len(pieces.dictionary) + 1
            )
            data = np.frombuffer(pieces.dictionary.buffers()[2], np.uint8, offsets[-1])
            counts, last_tokens = self._merger.run(data, offsets)
            is_end_marker = data[offsets[:-1]] == END_BYTE[0]
            yield _Pieces(
                pieces.indices.to_numpy(),
                is_end_marker,
                segment_sums(counts, offsets),
                offsets,
                last_tokens,
            )

    def _ids(self, pieces: _Pieces) -> np.ndarray:
        """Backtrack from each distinct piece's last token to recover its ids, then gather them in text order."""
        offsets = sizes_to_offsets(pieces.token_counts)
        ids = np.empty(offsets[-1], "<u4")
        starts = offsets[:-1]
        token_pos = offsets[1:] - 1
        byte_pos = pieces.byte_offsets[1:] - 1
        while len(token_pos):
            ids[token_pos] = tokens = pieces.last_tokens[byte_pos]
            has_more = token_pos > starts
            starts = starts[has_more]
            token_pos = token_pos[has_more] - 1
            byte_pos = (byte_pos - self._merger.token_bytes[tokens])[has_more]
        return ids[
            concat_ranges(offsets[pieces.codes], pieces.token_counts[pieces.codes])
        ]


def _join_texts(texts: pa.Array) -> bytes:
    return END_BYTE.join([*texts.cast(pa.large_binary()).to_numpy(False), b""])


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(description: dict) -> bool:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    added_tokens = description["added_tokens"]
    unsupported_options = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\s", token["content"]) for token in added_tokens),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
