"""Tests for the factorisation machine: pairwise interactions versus an explicit sum, and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstrata.llm import queries
from shopstrata.llm.classifiers import SparseRows, sample_training_examples
from shopstrata.llm.documents import select_keyed_texts
from shopstrata.llm.quality import compute_interactions, train_quality_model
from shopstrata.llm.toxicity import features
from shopstrata.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import assert_rows


def make_labels_df(spark, rows):
    return (
        create_local_df(spark, rows, "doc_id long, quality int")
        .coalesce(2)
        .withColumn("text", F.lit("unused"))
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.RandomState(0)
    parameters = rng.normal(size=(4, 20))
    rows = SparseRows(
        rng.permutation(20)[:12], rng.normal(size=12), np.array([0, 7, 7, 8, 12])
    )
    terms = np.split(
        parameters[:, rows.features].T * rows.values[:, None], rows.offsets[1:-1]
    )
    expected = [
        row_terms[:, 0].sum()
        + sum(a[1:] @ b[1:] for a, b in combinations(row_terms, 2))
        for row_terms in terms
    ]
    assert compute_interactions(parameters, rows)[0] == pytest.approx(expected)


def test_learns_interaction_between_metadata_and_structural_features(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 40).upper()
                if doc_id % 2
                else generate_text(doc_id, 40)
            ),
        )
        for doc_id in range(400)
    ]
    docs_df = documents(spark, rows).withColumn(
        "kind", F.when(F.col("doc_id") % 4 < 2, "headline")
    )
    label_rows = [(doc_id, int(doc_id % 4 in (1, 2))) for doc_id in range(400)]
    model = train_quality_model(
        docs_df, make_labels_df(spark, label_rows[:300]), metadata=["kind", "n_chars"]
    )
    assert_rows(
        model.score(docs_df).filter("doc_id >= 300").select("doc_id", "predicted"),
        label_rows[300:],
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    texts_df = select_keyed_texts(
        documents(spark, [(doc_id, "text") for doc_id in range(900)])
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(900)])
    original_sample, repartitioned_sample = (
        sorted(
            row.draw
            for row in sample_training_examples(
                texts_df, df, ["quality"], features, 50
            ).collect()
        )
        for df in (labels_df, labels_df.repartition(5))
    )
    assert original_sample == repartitioned_sample and len(original_sample) == 50


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = make_labels_df(
        spark,
        [
            (1, 0),
            (2, None),
            (3, 7),
            (6, 1),
            (7, 0),
            (8, 1),
            (8, 0),
            (9, 1),
            (None, 0),
            (99, 1),
        ],
    )
    model = train_quality_model(docs_df, labels_df, metadata=["n_chars", "a.b"])
    scores = model.score(docs_df).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.predicted for row in scores} == {0, 1}
    expected_accepted = [
        tuple(row)
        for row, score_row in zip(docs_df.collect(), scores, strict=True)
        if score_row.predicted
    ]
    assert_rows(model.accepted(docs_df), expected_accepted)
    assert_rows(model.accepted(documents(spark, [])), [])


def test_accepts_all_documents_when_labels_are_empty(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    scores_df = train_quality_model(docs_df, make_labels_df(spark, [])).score(docs_df)
    assert_rows(scores_df.drop("text_hash"), [(1, 0.5, 1), (2, 0.5, 1)])


def test_high_recall_for_both_classes_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    held_out_rows = [
        row
        for row in queries.quality_scores(spark, str(data_dir)).collect()
        if row.held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )
