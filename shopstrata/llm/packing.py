"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the squared lengths when
attention is masked at document boundaries. In descending order of length, each piece is assigned to the best-fitting
sequence that satisfies all three (Panigrahy et al., "Heuristics for vector bin packing", 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstrata.llm.batches import sizes_to_offsets, concat_ranges, rebatch_by_text_size
from shopstrata.llm.documents import select_keyed_texts, broadcast_model
from shopstrata.llm.tokenizer import CompiledTokenizer, get_default_vocabulary_path
from shopstrata.scratch import materialize

# Each shard leaves roughly one sequence underfilled, which at this size wastes about one sequence in 10,000.
PIECES_PER_SHARD = 40_000

# Per-capacity fit scores of a piece in each sequence; lower is tighter. Both arguments are fractions of capacity.
FIT_HEURISTICS = {
    "residual_norm": lambda residual, demand: (residual - demand) ** 2,
    "dot_product": lambda residual, demand: residual * demand,
}


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and the heuristic for choosing among feasible sequences.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` allows, so they add no constraint.
    ``weights`` sets the weight of tokens, documents and attention in ``rule``, which is a key of ``FIT_HEURISTICS``.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual_norm"

    def __post_init__(self) -> None:
        if self.rule not in FIT_HEURISTICS or min(self.capacities) < 1:
            raise ValueError(
                f"Capacities must be positive, and the rule one of {', '.join(FIT_HEURISTICS)}."
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))


def tokenize_and_split(
    docs: DataFrame, max_length: int, eos_id: int, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it into ``max_length``-token pieces; the first may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32 values). A null or empty
    text yields only ``eos_id``. Each row is split independently, even if its id is null or duplicated.
    """
    tokenizer = broadcast_model(
        docs.sparkSession,
        CompiledTokenizer(vocabulary_path or get_default_vocabulary_path()),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = tokenizer.value.encode(batch["text"], eos_id)
            n_full, remainder = np.divmod(np.diff(offsets) - 1, max_length)
            row_indices = np.repeat(np.arange(len(batch)), n_full + 1)
            piece = concat_ranges(np.zeros_like(n_full), n_full + 1)
            length = np.where(piece == 0, remainder[row_indices] + 1, max_length)
            piece_offsets = sizes_to_offsets(length)
            buffers = [
                None,
                pa.py_buffer((piece_offsets * ids.itemsize).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[row_indices],
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
                }
            )

    texts = select_keyed_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(
    pieces: DataFrame, limits: PackingLimits, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing any columns with those names.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through. Pieces are hash-partitioned into shards
    of bounded size, so each shard has the corpus's length distribution regardless of source skew. Ties in length are
    broken by id. A length that is null or cannot fit an empty sequence raises an error. Empty input returns no rows.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(materialized.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_ids, offsets = best_fit(shard["length"].to_numpy(), limits)
        sequence_ids += shard["sequence_id"][0].as_py() << 32
        packed = shard.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    # sequence_id holds the shard id until the shard is packed. Pieces with a null doc_id are hashed by row index.
    piece_hash = F.xxhash64(
        F.coalesce("doc_id", "_metadata.row_index"), "piece", "length"
    )
    sharded = materialized.withColumn(
        "sequence_id", F.pmod(piece_hash, F.lit(n_shards)).cast("int")
    )
    schema = (
        StructType([*materialized.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.repartitionById(n_shards, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, limits: PackingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties go to the lowest sequence id."""
    if not np.all((lengths >= 0) & (lengths <= limits.longest_piece)):
        raise ValueError(
            f"Every piece must have between 0 and {limits.longest_piece} tokens."
        )
    capacities = np.array(limits.capacities)[:, None]
    heuristic = FIT_HEURISTICS[limits.rule]
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)[:, :, None]
    residuals = np.repeat(capacities, len(lengths), axis=1)
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_sequences = 0
    for piece, demand in enumerate(demands):
        feasible = np.flatnonzero(residuals[0, :n_sequences] >= demand[0])
        feasible = feasible[(residuals.take(feasible, axis=1) >= demand).all(axis=0)]
        if len(feasible):
            scores = limits.weights @ heuristic(
                residuals.take(feasible, axis=1) / capacities, demand / capacities
            )
            sequence_id = feasible[scores.argmin()]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[piece], offsets[piece] = (
            sequence_id,
            limits.tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand[:, 0]
    return sequence_ids, offsets
