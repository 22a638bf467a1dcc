"""Tests for the recurrent language model: gradients, reference token counts and held-out scores."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstrata.llm import queries, recurrent
from shopstrata.llm.batches import sizes_to_offsets
from shopstrata.llm.language_model import ModelSettings, score_documents
from shopstrata.llm.recurrent import END, RecurrentNetwork
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import assert_rows

EXACT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def compute_expected_counts(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [
        [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]
        for _, text in rows
    ]
    held_out_flags = [is_held_out(doc_id) for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, held_out_flags, strict=True)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    log_probs = {
        token: math.log10((counts[token] + 0.5) / smoothed_total)
        for tokens in tokenized_docs
        for token in tokens
    }
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(map(log_probs.get, tokens)),
        )
        for (doc_id, _), tokens, held_out in zip(
            rows, tokenized_docs, held_out_flags, strict=True
        )
    ]


def compute_log_likelihoods(
    network: RecurrentNetwork, sequences: list[list[int]]
) -> np.ndarray:
    return network.log_likelihoods(
        np.concatenate(sequences).astype(np.uint16),
        sizes_to_offsets(list(map(len, sequences))),
    )


@pytest.fixture
def network() -> RecurrentNetwork:
    base_network = RecurrentNetwork.from_counts(
        np.arange(12.0, 0, -1), size=4, n_classes=3
    )
    return replace(
        base_network,
        state=np.random.RandomState(1).normal(0, 0.7, base_network.state.shape),
    )


def test_backpropagation_matches_numerical_gradient(network):
    rng = np.random.RandomState(2)
    ids = rng.randint(0, 12, (8, 5))
    window = ids[:-1], ids[1:], rng.rand(7, 5) < 0.9, rng.normal(0, 0.5, (4, 5))
    loss, gradient, _ = network.loss_and_gradient(*window)
    perturbed_networks = [
        replace(network, state=network.state + 1e-6 * basis_vector)
        for basis_vector in np.eye(len(gradient))
    ]
    numerical_gradient = [
        (perturbed.loss_and_gradient(*window)[0] - loss) / 1e-6
        for perturbed in perturbed_networks
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_next_token_probabilities_sum_to_one(network):
    log_likelihoods = [
        compute_log_likelihoods(network, [[3, 7, 5, token]])[0] for token in range(12)
    ]
    assert np.exp(
        log_likelihoods - compute_log_likelihoods(network, [[3, 7, 5]])
    ).sum() == pytest.approx(1, abs=1e-5)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    rng = np.random.RandomState(3)
    sequences = [[*rng.randint(1, 12, length), END] for length in (0, 300, 5, 0, 41, 2)]
    unbatched_scores = [
        compute_log_likelihoods(network, [sequence])[0] for sequence in sequences
    ]
    monkeypatch.setattr(recurrent, "_TOKENS_PER_STEP", 7)
    monkeypatch.setattr(recurrent, "_LANE_TOKENS", 50)
    assert compute_log_likelihoods(network, sequences) == pytest.approx(
        unbatched_scores, rel=1e-5
    )


def test_model_averaged_across_shards_learns_word_order(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [
        *((doc_id, " ".join(words * 5)) for doc_id in range(-1, 400)),
        (-2, " ".join(words[::-1] * 5)),
    ]
    scores_df = score_documents(
        documents(spark, rows),
        F.col("doc_id") < 0,
        ModelSettings(tokens_per_shard=3000),
    )
    reversed_row, forward_row = sorted(scores_df.where("held_out").collect())
    assert reversed_row.base_score == pytest.approx(forward_row.base_score)
    assert reversed_row.score < forward_row.base_score < 4 * forward_row.score


@pytest.mark.parametrize("first_held_out", [9, -10], ids=["some", "all"])
def test_edge_case_counts_are_exact_when_most_words_use_join_lookup(
    spark, first_held_out
):
    rows = [row for row in EDGE_CASE_ROWS if row[0] is not None or first_held_out > 0]
    settings = ModelSettings(vocabulary=10, listed_words=50, rounds=(1,))
    scores = score_documents(
        documents(spark, rows), F.col("doc_id") >= first_held_out, settings
    ).toArrow()
    expected = compute_expected_counts(
        rows, lambda doc_id: doc_id is not None and doc_id >= first_held_out
    )
    assert_rows(scores.select(EXACT_COLUMNS), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_empty_input_returns_no_scores(spark):
    assert_rows(score_documents(documents(spark, []), F.lit(False)), [])


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    scores = queries.language_model_scores(spark, str(data_dir)).toArrow()
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = compute_expected_counts(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_rows(scores.select(EXACT_COLUMNS), expected)
    held_out_pdf = scores.filter(scores["held_out"]).to_pandas()
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.15
