"""Shared classifier utilities: sparse feature matrices and bounded sampling of labelled training documents."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.columns import named
from shopstrata.llm.batches import (
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from shopstrata.llm.documents import DOCUMENT_KEY


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``values`` and the 32-bit ids in ``features``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_table(cls, examples: pa.Table) -> "SparseRows":
        (features, offsets), (values, _) = from_list_array(
            examples["features"]
        ), from_list_array(examples["values"])
        return cls(features, values, offsets)

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a feature count matrix from the row index and feature id of every occurrence."""
        packed_keys, counts = np.unique(
            row_indices << 32 | features.astype(np.int64), return_counts=True
        )
        offsets = np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32)
        return cls(packed_keys.astype(np.int32), counts.astype(np.float32), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.offsets))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.features[positions], self.values[positions], sizes_to_offsets(sizes)
        )

    def preceded_by(self, features: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Return a copy with the matching row of the ``features`` and ``values`` matrices prepended to each row."""
        positions = np.repeat(self.offsets[:-1], features.shape[1])
        offsets = self.offsets + np.arange(len(self.offsets)) * features.shape[1]
        features = np.insert(self.features, positions, features.ravel())
        values = np.insert(self.values, positions, values.ravel())
        return SparseRows(features, values, offsets)


def sample_training_examples(
    texts: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    extract_features: Callable[[pa.RecordBatch], SparseRows],
    max_examples: int,
) -> DataFrame:
    """Return ``features``, ``values``, ``labels`` and a pseudorandom ``draw`` for up to ``max_examples`` documents.

    The labelled ids with the smallest hashes are sampled, so the result is independent of table layout. A label
    other than 0 or 1 is treated as missing, and becomes NaN if the row has another valid label. Duplicate ids
    resolve to the highest label and the text with the smallest hash. Null ids are dropped.
    """
    label_values = [named(target).try_cast("double") for target in targets]
    valid_labels = [F.when(value.isin(0, 1), value) for value in label_values]
    valid_df = labels.filter(
        F.col("doc_id").isNotNull() & F.coalesce(*valid_labels).isNotNull()
    )
    doc_id = F.col("doc_id").cast("long")
    n_buckets = 1 << 40
    sample_hash = F.pmod(F.xxhash64(doc_id), F.lit(n_buckets))
    # Prefilter by hash to avoid sorting labels that would fall outside the limit.
    candidates = valid_df.filter(
        sample_hash <= n_buckets * (2.0 * max_examples + 100) / max(valid_df.count(), 1)
    )
    label_array = F.array(
        *[F.coalesce(F.max(label), F.lit(float("nan"))) for label in valid_labels]
    ).alias("labels")
    sample = (
        candidates.groupBy(doc_id.alias("doc_id"))
        .agg(label_array)
        .withColumn("draw", sample_hash)
    )
    sample = sample.orderBy("draw", "doc_id").limit(max_examples)

    row = F.struct(
        *DOCUMENT_KEY,
        *[name for name in texts.columns if name not in DOCUMENT_KEY],
        "draw",
        "labels"
    )
    sampled_docs = (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(row).alias("row"))
        .select("row.*")
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            rows = extract_features(batch)
            features = to_list_array(rows.features, rows.offsets)
            weights = to_list_array(rows.values, rows.offsets)
            yield batch.select(["draw", "labels"]).append_column(
                "features", features
            ).append_column("values", weights)

    return sampled_docs.mapInArrow(
        build_examples,
        "draw long, labels array<double>, features array<int>, values array<float>",
    )


def collect_training_data(examples: pa.Table) -> tuple[SparseRows, np.ndarray]:
    """Sort :func:`sample_training_examples` output by ``draw`` and return its features and a label column per target."""
    examples = examples.sort_by("draw")
    return SparseRows.from_table(examples), from_list_array(examples["labels"])[
        0
    ].reshape(len(examples), -1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
