"""Tests for the toxicity classifier chain, including evaluation on held-out documents."""

import numpy as np
from pyspark.sql import functions as F

from shopstrata.llm import queries, toxicity
from shopstrata.llm.classifiers import SparseRows
from shopstrata.llm.toxicity import Category, Link, train_toxicity_chain
from shopstrata.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import assert_rows


def test_chain_link_learns_from_upstream_probabilities():
    labels = np.arange(200) % 2.0
    empty_features = SparseRows(
        np.empty(0, np.int32), np.empty(0, np.float32), np.zeros(201, np.int64)
    )
    upstream_probs = (0.1 + 0.8 * labels)[:, None]
    assert np.array_equal(
        Link.fit(empty_features, upstream_probs, labels).probabilities(
            empty_features, upstream_probs
        )
        > 0.5,
        labels,
    )


def test_chain_learns_each_category_and_propagates_out_of_fold_probabilities(
    spark, monkeypatch
):
    # "grak" and "zorp" are synthetic placeholders for an insult and a threat.
    category_flags = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 7 == 0)) for doc_id in range(500)
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 60)} {'GRAK! ' * rude} {'(zorp)' * threat}")
        for doc_id, rude, threat in category_flags
    ]
    label_rows = [
        (doc_id, rude, threat, rude | threat) for doc_id, rude, threat in category_flags
    ]
    labels_df = create_local_df(
        spark, label_rows[:350], "doc_id long, rude int, threat int, toxic int"
    )
    captured_probs = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(examples, category, upstream_probs, folds):
        captured_probs.append(upstream_probs)
        return original_fit_link(examples, category, upstream_probs, folds)

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    docs_df = documents(spark, rows)
    chain = train_toxicity_chain(
        docs_df, labels_df, [Category("rude"), Category("threat"), Category("toxic")]
    )
    scores = sorted(chain.score(docs_df).drop("text_hash").collect())
    assert [
        (row[0], *(int(score >= 0.5) for score in row[1:])) for row in scores
    ] == label_rows

    assert [probs.shape for probs in captured_probs] == [(350, 0), (350, 1), (350, 2)]
    in_sample = np.sort([row.rude_score for row in scores[:350]])
    out_of_fold = np.sort(captured_probs[1][:, 0])
    assert (out_of_fold > 0.5).sum() == 70 and out_of_fold[-70:].mean() < in_sample[
        -70:
    ].mean()


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    label_rows = [(1, 1), (2, None), (3, 7), (6, 0), (8, 1), (8, 0), (None, 1)]
    labels_df = create_local_df(spark, label_rows, "doc_id long, toxic int")
    chain = train_toxicity_chain(docs_df, labels_df)
    scores = chain.score(docs_df).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for row in scores for score in row[2:]
    )
    assert_rows(chain.score(documents(spark, [])), [])


def test_predicts_non_toxic_when_labels_are_empty(spark):
    docs_df = documents(spark, [(1, "text")])
    chain = train_toxicity_chain(
        docs_df, create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert chain.score(docs_df).first().toxic_score < 0.5


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), table_name)
        for table_name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores_df = (
        train_toxicity_chain(docs_df, labels_df.filter(~is_held_out))
        .score(docs_df.filter(is_held_out))
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        scores_df.groupBy("toxic")
        .agg(F.avg((F.col("toxic_score") >= 0.5).cast("int")))
        .collect()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.005, positive_rates


def test_query_classifies_every_document(spark, data_root):
    data_dir = data_root / "sf0.001"
    predictions = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert sorted((row.doc_id,) for row in predictions) == sorted(
        read_sample_rows(data_dir, "documents", "doc_id")
    )
    assert {row.toxic for row in predictions} == {False, True}
