"""Toxicity scoring with a linear classifier chain (Read et al., "Classifier chains for multi-label classification").

Each category's model takes word features and the predicted probabilities of the preceding categories. Training
uses out-of-fold probabilities to avoid label leakage, so a later model learns how reliable an earlier one is on
unseen text rather than on its own training data.
"""

import pickle
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
from shopstrata.llm.documents import DOCUMENT_KEY, select_keyed_texts, broadcast_model
from shopstrata.scratch import materialize

MAX_EXAMPLES = 10_000
FOLDS = 4
STEM_LENGTH = 5

# Maximum vocabulary size per model. The words most strongly associated with its category are kept.
MAX_WORDS = 4096

_ASCII_PUNCTUATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
_LEAST_EVIDENCE = 4.5
_SPARSITY = 0.1
_SHRINKAGE = 0.02
_STEPS = 200


@dataclass(frozen=True)
class Category:
    """A category in the chain, trained on the label column ``label``, which defaults to ``name``.

    When labels are coarser than categories, ``seeds`` refine them: a positively labelled document stays positive
    only if it contains a seed word. The model then learns which other words co-occur with the seeds.
    """

    name: str
    label: str | None = None
    seeds: tuple[str, ...] = ()


# Defaults for a single binary toxicity label: two common kinds of abuse, followed by overall toxicity.
DEFAULT_CATEGORIES = (
    Category(
        "insult",
        "toxic",
        ("clown", "dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    ),
    Category(
        "contempt",
        "toxic",
        ("disgusting", "filth", "pathetic", "scum", "trash", "vermin", "worthless"),
    ),
    Category("toxic"),
)


@dataclass(frozen=True)
class Link:
    """A logistic regression in the chain. ``weights`` is ordered: ``words``, preceding categories, intercept."""

    words: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: SparseRows, earlier: np.ndarray, labels: np.ndarray) -> "Link":
        """Fit with accelerated projected gradient descent, ignoring rows whose label is NaN.

        Word weights are sparse and non-negative, so padding with benign words cannot cancel out abusive ones.
        """
        is_labelled = ~np.isnan(labels)
        is_positive = labels == 1
        words, word_scales = _select_discriminative_words(
            rows, is_positive, is_labelled & ~is_positive
        )
        row_ids, col_ids, values = _build_design_matrix(rows, earlier, words)
        scales = np.concatenate([word_scales, np.ones(earlier.shape[1] + 1)])
        values = values * scales[col_ids] * is_labelled[row_ids]
        is_word = np.arange(len(scales)) < len(words)
        prior = np.zeros(len(scales))
        prior[-1] = np.log(
            (is_positive.sum() + 0.1) / (is_labelled.sum() - is_positive.sum() + 0.9)
        )

        curvature = (
            np.bincount(
                col_ids, values * np.bincount(row_ids, values)[row_ids], len(scales)
            )
            / 4
            + _SHRINKAGE
        )
        weights = lookahead = prior
        for step in range(_STEPS):
            errors = (
                sigmoid(np.bincount(row_ids, values * lookahead[col_ids], len(rows)))
                - is_positive
            )
            gradient = np.bincount(
                col_ids, values * errors[row_ids], len(scales)
            ) + _SHRINKAGE * (lookahead - prior)
            updated = lookahead - (gradient + _SPARSITY * is_word) / curvature
            updated[is_word] = np.maximum(updated[is_word], 0)
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )
        is_active = ~is_word | (weights > 0)
        return cls(words[is_active[is_word]], (weights * scales)[is_active])

    def probabilities(self, rows: SparseRows, earlier: np.ndarray) -> np.ndarray:
        row_ids, col_ids, values = _build_design_matrix(rows, earlier, self.words)
        return sigmoid(np.bincount(row_ids, values * self.weights[col_ids], len(rows)))


@dataclass(frozen=True)
class ToxicityChain:
    """Category names and their fitted models, in chain order."""

    names: tuple[str, ...]
    links: tuple[Link, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and one ``<name>_score`` probability per category for every row.

        Null text is scored as an empty string. Rows with a null or duplicate id are scored like any other. Empty
        input returns no rows, and extra columns are ignored.
        """
        broadcast_links = broadcast_model(docs.sparkSession, self.links)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                rows = features(batch)
                scores = np.empty((len(batch), 0))
                for link in broadcast_links.value:
                    scores = np.column_stack([scores, link.probabilities(rows, scores)])
                yield batch.select(DOCUMENT_KEY).append_column(
                    "scores", pa.array(list(scores))
                )

        scored = select_keyed_texts(docs).mapInArrow(
            score_batches, "doc_id long, text_hash long, scores array<double>"
        )
        return scored.select(
            *DOCUMENT_KEY,
            *[
                F.col("scores")[i].alias(f"{name}_score")
                for i, name in enumerate(self.names)
            ],
        )


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[Category] = DEFAULT_CATEGORIES,
    folds: int = FOLDS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityChain:
    """Fit one model per category to ``labels``, on at most ``max_examples`` untruncated documents.

    See :func:`sample_training_examples` for the sampling method. Each category skips examples missing its label, and
    predicts a low probability for every text if none remain. A category's folds are fitted in parallel.
    """
    label_columns = [category.label or category.name for category in categories]
    examples = materialize(
        sample_training_examples(
            select_keyed_texts(docs), labels, label_columns, features, max_examples
        )
    )
    links = []
    out_of_fold = np.empty((examples.count(), 0))
    for index, category in enumerate(categories):
        is_last = index == len(categories) - 1
        link, predictions = _fit_link(
            examples, category, out_of_fold, 0 if is_last else folds
        )
        links = [*links, link]
        out_of_fold = np.column_stack([out_of_fold, predictions])
    return ToxicityChain(tuple(category.name for category in categories), tuple(links))


def features(batch: pa.RecordBatch) -> SparseRows:
    """Compute length-normalised, log-scaled term frequencies for each ``text``, ignoring case and punctuation.

    Long words also count towards their prefix stem, so the model generalises across inflected forms.
    """
    data, offsets = to_utf8_buffer(batch["text"])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(_ASCII_PUNCTUATION_TABLE)),
    ]
    words = Words.of(pa.Array.from_buffers(pa.large_string(), len(batch), buffers))
    terms = pc.utf8_lower(pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION))
    word_hashes, stem_hashes = (
        hash_strings(tokens) >> 33
        for tokens in (terms, pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH))
    )
    row_ids = words.owners
    has_distinct_stem = (word_hashes != stem_hashes)[words.codes]
    term_counts = SparseRows.counting(
        np.concatenate([row_ids, row_ids[has_distinct_stem]]),
        np.concatenate(
            [word_hashes[words.codes], stem_hashes[words.codes[has_distinct_stem]]]
        ),
        len(batch),
    )
    term_frequencies = term_counts.values / (words.sizes[term_counts.owners] + 50)
    return SparseRows(
        term_counts.features,
        np.log1p(400 * term_frequencies, dtype=np.float32),
        term_counts.offsets,
    )


def _fit_link(
    examples: DataFrame, category: Category, earlier: np.ndarray, folds: int
) -> tuple[Link, np.ndarray]:
    """Return a category's model fitted on all examples, and each example's out-of-fold probability."""
    seed_hashes = (
        hash_strings(pc.utf8_lower(pa.array(category.seeds, pa.string()))) >> 33
    ).astype(np.int32)

    def fit_fold(table: pa.Table) -> pa.Table:
        fold, (rows, labels) = table["fold"][0].as_py(), collect_training_data(table)
        labels = labels[:, earlier.shape[1]]
        if len(seed_hashes):
            labels = labels * (
                segment_sums(
                    np.isin(rows.features, seed_hashes), rows.offsets, np.int64
                )
                > 0
            )
        is_held_out = (np.arange(len(rows)) % max(folds, 1) == fold) & (fold < folds)
        link = Link.fit(rows, earlier, np.where(is_held_out, np.nan, labels))
        result = vars(link), link.probabilities(rows, earlier) * is_held_out
        return pa.table({"fold": [table["fold"][0]], "result": [pickle.dumps(result)]})

    replicated = examples.withColumn(
        "fold", F.explode(F.lit(list(range(folds + 1))))
    ).repartitionById(folds + 1, "fold")
    fitted_folds = (
        replicated.groupBy("fold")
        .applyInArrow(fit_fold, "fold int, result binary")
        .collect()
    )
    if not fitted_folds:
        return Link(
            np.empty(0, np.int32), np.append(np.zeros(earlier.shape[1]), np.log(1 / 9))
        ), np.empty(0)
    results = {row["fold"]: pickle.loads(row["result"]) for row in fitted_folds}
    return Link(**results[folds][0]), sum(
        predictions for _, predictions in results.values()
    )


def _select_discriminative_words(
    rows: SparseRows, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words significantly overrepresented in positive rows, and their scaled log-count ratios.

    Scaling features by these ratios follows Wang and Manning, "Baselines and bigrams", 2012.
    """
    encoded = pa.array(rows.features).dictionary_encode()
    row_ids = rows.owners
    words = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    pos_counts, neg_counts = (
        np.bincount(codes[mask[row_ids]], minlength=len(words))
        for mask in (is_positive, is_negative)
    )
    base_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    word_rates = (pos_counts + base_rate) / (pos_counts + neg_counts + 1)
    log_ratios = np.log(word_rates / (1 - word_rates)) - np.log(
        base_rate / (1 - base_rate)
    )
    llr_scores = pos_counts * np.log(word_rates / base_rate) + neg_counts * np.log(
        (1 - word_rates) / (1 - base_rate)
    )
    selected = np.flatnonzero((log_ratios > 1) & (llr_scores >= _LEAST_EVIDENCE))
    selected = selected[np.argsort(-llr_scores[selected], kind="stable")[:MAX_WORDS]]
    return words[selected], log_ratios[selected] / 4


def _build_design_matrix(
    rows: SparseRows, earlier: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO (row, column, value) arrays for ``words``, the preceding categories' scores and the intercept."""
    col_ids = (
        pc.index_in(pa.array(rows.features), pa.array(words)).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(col_ids >= 0)
    dense = np.column_stack([earlier, np.ones(len(rows))])
    dense_rows, dense_columns = np.indices(dense.shape).reshape(2, -1)
    return (
        np.concatenate([rows.owners[matched], dense_rows]),
        np.concatenate([col_ids[matched], len(words) + dense_columns]),
        np.concatenate([rows.values[matched], dense.ravel()]),
    )
