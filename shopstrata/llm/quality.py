"""A quality classifier: a factorisation machine over hashed words, structural text statistics and metadata.

Each feature has a weight and a short vector of latent factors, and each pair of features in a document interacts
through the dot product of their factors. The sum over all pairs is half the difference between the squared sum and
the sum of squares, so it takes time linear in the number of features (Rendle, "Factorization machines", 2010).
"""

import pickle
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shopstrata.columns import named
from shopstrata.llm.batches import (
    Words,
    to_utf8_buffer,
    hash_strings,
    segment_sums,
    rebatch_by_text_size,
)
from shopstrata.llm.classifiers import (
    SparseRows,
    collect_training_data,
    sigmoid,
    sample_training_examples,
)
from shopstrata.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    broadcast_model,
    sanitized_text,
    exclude_documents,
)

MAX_EXAMPLES = 10_000
HASHED_FEATURES = 1 << 17
RANK = 4

# Byte classes whose frequencies describe a text's structure. The last holds the lead bytes of non-ASCII characters.
_SENTENCE_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION,
    string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION),
    b"\n",
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_TABLE = bytes(
    next((i for i, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class), 0)
    for byte in range(256)
)

# Feature indices below this value are reserved for the text statistics.
N_STATISTICS = len(_BYTE_CLASSES) + 6

_BATCH_ROWS, _STEPS, _MOST_PASSES = 32, 600, 30
_LEARNING_RATE, _WEIGHT_DECAY = 0.2, 0.003


@dataclass(frozen=True)
class FactorisationMachine:
    """``parameters`` has a column per feature: its weight, then its factors. Statistics are standardised first."""

    bias: float
    parameters: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, rank: int
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with mini-batch AdaGrad."""
        statistics = rows.values[_statistic_indices(rows)]
        rng = np.random.RandomState(0)
        parameters = np.zeros((1 + rank, N_STATISTICS + HASHED_FEATURES), np.float32)
        seen_features = np.flatnonzero(np.bincount(rows.features))
        parameters[1:, seen_features] = rng.normal(0, 0.02, (rank, len(seen_features)))
        scaler = cls(
            0.0,
            parameters,
            statistics.mean(axis=0),
            statistics.std(axis=0) + np.float32(0.03),
        )
        rows, grad_sq_sums = scaler._standardised(rows), np.ones_like(parameters)
        bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        bias_grad_sq_sum = 1.0

        n_epochs = min(max(_STEPS * _BATCH_ROWS // len(rows), 2), _MOST_PASSES)
        order = np.concatenate([rng.permutation(len(rows)) for _ in range(n_epochs)])
        for start in range(0, len(order), _BATCH_ROWS):
            batch_indices = order[start : start + _BATCH_ROWS]
            batch = rows.take(batch_indices)
            logits, terms, sums = compute_interactions(parameters, batch)
            errors = (sigmoid(bias + logits) - labels[batch_indices]).astype(np.float32)
            term_grads = sums.take(batch.owners, axis=1) - terms
            term_grads[0] = 1
            term_grads *= errors[batch.owners] * batch.values
            active, inverse = np.unique(batch.features, return_inverse=True)
            gradient = (
                np.stack([np.bincount(inverse, grad) for grad in term_grads])
                + _WEIGHT_DECAY * parameters[:, active]
            )
            grad_sq_sums[:, active] += gradient**2
            parameters[:, active] -= (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[:, active])
            )
            bias_grad_sq_sum += errors.sum() ** 2
            bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
        return cls(float(bias), parameters, scaler.means, scaler.spreads)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(
            self.bias
            + compute_interactions(self.parameters, self._standardised(rows))[0].astype(
                np.float64
            )
        )

    def _standardised(self, rows: SparseRows) -> SparseRows:
        indices = _statistic_indices(rows)
        values = rows.values.copy()
        values[indices] = np.arcsinh((values[indices] - self.means) / self.spreads)
        return SparseRows(rows.features, values, rows.offsets)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the names of the metadata columns it uses."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, a ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) for every row.

        A null text is scored as an empty one, and null metadata is its own category. Rows with a null or duplicate
        id are scored like any other. Empty input returns no rows, and extra columns are ignored.
        """
        model = broadcast_model(docs.sparkSession, self.machine)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                yield batch.select(DOCUMENT_KEY).append_column(
                    "score", pa.array(model.value.probabilities(features(batch)))
                )

        scores = _select_model_inputs(docs, self.metadata).mapInArrow(
            score_batches, "doc_id long, text_hash long, score double"
        )
        return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be high quality, with all columns unchanged."""
        return exclude_documents(docs, self.score(docs).filter("predicted = 0"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, ``quality``), using at most ``max_examples`` whole documents.

    ``metadata`` lists columns of ``docs`` to use alongside the text; numeric values are bucketed on a log scale.
    See :func:`sample_training_examples` for the sampling method. With no training examples, every score is 0.5.
    """

    def fit(examples: pa.Table) -> pa.Table:
        rows, targets = collect_training_data(examples)
        return pa.table(
            {
                "fields": [
                    pickle.dumps(
                        vars(FactorisationMachine.fit(rows, targets[:, 0], rank))
                    )
                ]
            }
        )

    examples = sample_training_examples(
        _select_model_inputs(docs, metadata),
        labels,
        ["quality"],
        features,
        max_examples,
    )
    zeros = np.zeros((1, N_STATISTICS + HASHED_FEATURES), np.float32)
    model = FactorisationMachine(
        0.0, zeros, np.zeros(N_STATISTICS), np.ones(N_STATISTICS)
    )
    for fitted in (
        examples.groupBy(F.lit(True).alias("all"))
        .applyInArrow(fit, "fields binary")
        .collect()
    ):
        model = FactorisationMachine(**pickle.loads(fitted["fields"]))
    return QualityModel(model, tuple(metadata))


def compute_interactions(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's linear term plus all pairwise interactions, along with the intermediate terms and sums."""
    terms = parameters.take(rows.features, axis=1) * rows.values
    sums = segment_sums(terms, rows.offsets)
    sum_of_squares = segment_sums(np.square(terms[1:]).sum(axis=0), rows.offsets)
    return (
        sums[0] + 0.5 * (np.square(sums[1:]).sum(axis=0) - sum_of_squares),
        terms,
        sums,
    )


def features(batch: pa.RecordBatch) -> SparseRows:
    """Extract each row's text statistics, its hashed ``tags``, and the square-root term frequencies of its ``text``."""
    words = Words.of(batch["text"])
    term_counts = SparseRows.counting(
        words.owners, _hash_features(words.distinct)[words.codes], len(batch)
    )
    tags = _hash_features(batch["tags"].flatten()).reshape(len(batch), -1)
    leading_features = np.hstack(
        [np.tile(np.arange(N_STATISTICS), (len(batch), 1)), tags]
    )
    leading_values = np.hstack(
        [
            _compute_text_statistics(batch["text"], words, term_counts),
            np.ones(tags.shape),
        ]
    )
    term_weights = np.sqrt(
        term_counts.values / (words.sizes[term_counts.owners] + 10), dtype=np.float32
    )
    return SparseRows(
        term_counts.features, term_weights, term_counts.offsets
    ).preceded_by(leading_features, leading_values)


def _compute_text_statistics(
    texts: pa.Array, words: Words, term_counts: SparseRows
) -> np.ndarray:
    """Compute structural statistics per text. Denominators are smoothed to avoid extreme ratios for short texts."""
    data, offsets = to_utf8_buffer(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    n_classes = len(_BYTE_CLASSES)
    positions = np.flatnonzero(class_ids != 0)
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    class_counts = np.bincount(
        row_indices * n_classes + class_ids[positions] - 1,
        minlength=len(texts) * n_classes,
    ).reshape(-1, n_classes)

    repeats_previous = np.append(np.diff(words.codes, prepend=-1) == 0, False)
    repeats_previous[words.offsets] = False
    n_bytes = np.diff(offsets)
    n_words = words.sizes + 10
    return np.column_stack(
        [
            np.sqrt(class_counts / (n_bytes[:, None] + 50)),
            np.log1p(words.sizes),
            np.log((n_bytes + 60) / n_words),
            np.sqrt(
                segment_sums(repeats_previous[:-1], words.offsets, np.int64) / n_words
            ),
            (words.sizes - np.diff(term_counts.offsets)) / n_words,
            np.sqrt(
                segment_sums(
                    term_counts.values * (term_counts.values - 1), term_counts.offsets
                )
            )
            / n_words,
            (segment_sums(term_counts.values == 1, term_counts.offsets, np.int64) + 6)
            / n_words,
        ]
    )


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.offsets[:-1, None] + np.arange(N_STATISTICS)


def _hash_features(strings: pa.Array) -> np.ndarray:
    return N_STATISTICS + (hash_strings(strings) % HASHED_FEATURES).astype(np.int64)


def _select_model_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    def build_tag(name: str) -> Column:
        value = named(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.log2(F.abs(value.cast("double")) + 1))
        return F.concat_ws(" = ", F.lit(f"column {name}"), value.cast("string"))

    tags = F.array(*map(build_tag, metadata)).cast("array<string>")
    return docs.select(
        *key_columns(), sanitized_text().alias("text"), tags.alias("tags")
    )
