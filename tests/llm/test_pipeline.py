"""End-to-end pipeline test on a corpus seeded with a case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, replace_words, generate_text
from tests.llm.test_token_counts import library_ids


def test_pipeline_drops_expected_documents_per_stage_and_packs_remaining_tokens(
    spark, tmp_path, monkeypatch
):
    benchmark_text = generate_text(999, 30)
    clean_docs = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 160)}
    # Synthetic text, deliberately corrupted for this test.
    corrupted_docs = {
        doc_id: generate_text(doc_id, 150).replace(" ", "### ")
        for doc_id in range(200, 230)
    }
    injected_docs = {
        300: clean_docs[100],
        301: replace_words(clean_docs[101], 70),
        302: f"{generate_text(302, 100)} {benchmark_text} {generate_text(303, 50)}",
    }
    doc_ids, texts = zip(
        *(clean_docs | corrupted_docs | injected_docs).items(),
        *EDGE_CASE_ROWS,
        strict=True,
    )
    char_counts = [len(text) if text else None for text in texts]
    docs = pa.table(
        {"doc_id": doc_ids, "text": texts, "n_chars": char_counts, "kept": doc_ids}
    )
    labels = pa.table(
        {
            "doc_id": [*clean_docs, *corrupted_docs],
            "quality": [1] * len(clean_docs) + [0] * len(corrupted_docs),
        }
    )
    benchmark = pa.table({"item_id": [1], "text": [benchmark_text]})
    for name, table in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    stage_input_ids = []

    def spy_on_stage(stage):
        def wrapper(spark, df, data_dir):
            assert df.columns == docs.column_names
            stage_input_ids.append(
                {
                    row.doc_id
                    for row in df.filter("doc_id >= 100").select("doc_id").collect()
                }
            )
            return stage(spark, df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    dropped_ids = [
        before - after
        for before, after in zip(stage_input_ids, stage_input_ids[1:], strict=False)
    ]
    assert dropped_ids == [set(corrupted_docs), {300}, {301}, {302}]
    token_counts = dict(
        pieces_df.filter("doc_id >= 100").groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in clean_docs.items()
    }
