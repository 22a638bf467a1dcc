"""Tests for the extendible hash index and exact deduplication."""

from collections import Counter

from pyspark.sql import functions as F

from shopstrata.llm import queries
from shopstrata.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shopstrata.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_duckdb_connection,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows, connect_duckdb

# A third of these rows share the same text, with varying trailing whitespace.
SKEWED_ROWS = [
    (
        doc_id,
        (
            generate_text(0, 20) + " " * (doc_id % 7)
            if doc_id % 3 == 0
            else generate_text(doc_id // 2, 20)
        ),
    )
    for doc_id in range(600)
]


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.exact_duplicates(spark, str(data_dir)),
        connect_duckdb(data_dir),
        EXACT_DUPLICATES_SQL,
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id + 100, text) for doc_id, text in SKEWED_ROWS] + EDGE_CASE_ROWS
    )
    index = HashIndex(
        spark, str(tmp_path), hasher=lambda data: F.length(data) % 2
    ).build(docs_df, page_bytes=40_000)
    assert_matches_sql(
        index.groups().drop("text_hash"),
        create_duckdb_connection(docs_df),
        EXACT_DUPLICATES_SQL,
    )


def test_splits_oversized_buckets_and_spreads_hot_key_across_pages(spark, tmp_path):
    docs_df = documents(spark, SKEWED_ROWS)
    index = HashIndex(spark, str(tmp_path)).build(docs_df, page_bytes=8000)
    slots = index.directory.collect()
    global_depth = max(slot.depth for slot in slots)
    assert sorted(slot.slot for slot in slots) == list(range(2**global_depth))
    slots_per_bucket = Counter((slot.first_page, slot.depth) for slot in slots)
    assert all(
        n_slots == 2 ** (global_depth - local_depth)
        for (_, local_depth), n_slots in slots_per_bucket.items()
    )
    assert (
        min(slot.depth for slot in slots) < global_depth
        and sum(slot.n_pages > 1 for slot in slots) == 1
    )
    assert max(Counter(row.entry >> 32 for row in index.pages.collect()).values()) < 80
    assert_matches_sql(
        index.groups().drop("text_hash"),
        create_duckdb_connection(docs_df),
        EXACT_DUPLICATES_SQL,
    )

    new_docs_df = documents(
        spark, [(1, generate_text(5, 20).replace(" ", "\n")), (2, "new")]
    )
    assert_rows(
        HashIndex(spark, str(tmp_path)).find(new_docs_df).select("doc_id"), [(1,)]
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (30, "twice"),
            (30, "twice"),
            (31, "a b"),
            (32, "a  b"),
            (33, "A b"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 4, 5, 6, 7, -5, 9, 9, None, 30, 32, 33]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
