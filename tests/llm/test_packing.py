"""Tests for sequence packing: best-fit assignments versus brute force, and a pack/unpack round trip."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstrata.llm import queries
from shopstrata.llm.packing import (
    PackingLimits,
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.llm.test_token_counts import library_ids


def split_token_chunks(text: str | None, max_length: int) -> list[bytes]:
    ids = np.array([*library_ids(text), 2], "<u4")
    return [
        chunk.tobytes()
        for chunk in np.split(
            ids, range((len(ids) - 1) % max_length + 1, len(ids), max_length)
        )
    ]


def brute_force(lengths: list[int], limits: PackingLimits) -> list[int]:
    def compute_usage(piece_lengths: list[int]) -> tuple:
        return (
            sum(piece_lengths),
            len(piece_lengths),
            sum(length**2 for length in piece_lengths),
        )

    def compute_placement_cost(piece_lengths: list[int], length: int) -> float:
        dimensions = zip(
            limits.weights,
            limits.capacities,
            compute_usage(piece_lengths),
            compute_usage([length]),
            strict=True,
        )
        if limits.rule == "dot_product":
            return sum(
                weight * (capacity - used) * demand / capacity**2
                for weight, capacity, used, demand in dimensions
            )
        return sum(
            weight * ((capacity - used - demand) / capacity) ** 2
            for weight, capacity, used, demand in dimensions
        )

    sequences, assignments = [], []
    for length in lengths:
        candidates = [
            i
            for i, sequence in enumerate(sequences)
            if np.all(np.array(compute_usage([*sequence, length])) <= limits.capacities)
        ]
        assignments.append(
            min(
                candidates,
                key=lambda i: compute_placement_cost(sequences[i], length),
                default=len(sequences),
            )
        )
        sequences += [[]] * (assignments[-1] == len(sequences))
        sequences[assignments[-1]].append(length)
    return assignments


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_matches_brute_force(rule):
    limits = PackingLimits(
        tokens=128, documents=4, attention=4096, weights=(1, 0.5, 0.25), rule=rule
    )
    lengths = sorted(random.Random(0).choices(range(1, 65), k=200), reverse=True)
    assert best_fit(np.array(lengths), limits)[0].tolist() == brute_force(
        lengths, limits
    )


def test_rejects_oversized_pieces_and_invalid_limits():
    with pytest.raises(ValueError, match="between 0 and 10 tokens"):
        best_fit(np.array([11]), PackingLimits(tokens=64, attention=100))
    with pytest.raises(ValueError, match="positive"):
        PackingLimits(documents=0)


def test_packed_edge_case_rows_round_trip_and_respect_limits(spark):
    limits = PackingLimits(tokens=300, documents=3, attention=256**2)
    packed_df = pack(
        tokenize_and_split(documents(spark, EDGE_CASE_ROWS), limits.longest_piece, 2),
        limits,
        pieces_per_shard=100,
    )
    piece_counts = Counter()
    for row in assemble_sequences(packed_df).collect():
        lengths = np.array(row.lengths)
        assert (
            lengths.sum() <= 300 and len(lengths) <= 3 and lengths @ lengths <= 256**2
        )
        chunks = np.split(np.frombuffer(row.ids, "<u4"), lengths.cumsum()[:-1])
        piece_counts.update(
            zip(row.doc_ids, (chunk.tobytes() for chunk in chunks), strict=True)
        )
    assert piece_counts == Counter(
        (doc_id, chunk)
        for doc_id, text in EDGE_CASE_ROWS
        for chunk in split_token_chunks(text, 256)
    )


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_piece_layout(documents(spark, [])).isEmpty()


def test_sample_data_packing_is_complete_contiguous_and_near_optimal(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = queries.packed_pieces(spark, str(data_dir)).collect()
    expected = []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        chunks = split_token_chunks(text, 1024)
        for i, chunk in enumerate(chunks):
            expected.append(
                (
                    doc_id,
                    i,
                    len(b"".join(chunks[:i])) // 4,
                    len(chunk) // 4,
                    zlib.crc32(chunk),
                )
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    lower_bound = max(
        math.ceil(sum(sequence_lengths.values()) / 1024),
        sum(row.length > 512 for row in rows),
    )
    assert (
        max(sequence_lengths.values()) <= 1024
        and len(sequence_lengths) <= 1.02 * lower_bound
    )
