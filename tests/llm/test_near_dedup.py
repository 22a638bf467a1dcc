"""Tests comparing HyperMinHash estimates with exact similarities, and duplicate groups with an all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm import hyperminhash, queries
from shopstrata.llm.hyperminhash import ShingleSets
from shopstrata.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shopstrata.llm.sql import NEAR_DUPLICATES_SQL
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_duckdb_connection,
    replace_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows, connect_duckdb


def make_overlapping_sets(
    n_words: int, shift: int, n_pairs: int
) -> tuple[ShingleSets, ShingleSets]:
    def build_shingle_sets(start: int) -> ShingleSets:
        texts = [
            " ".join(f"{pair_id}w{i}" for i in range(start, start + n_words))
            for pair_id in range(n_pairs)
        ]
        return ShingleSets.of(pa.array(texts), 5)

    return build_shingle_sets(0), build_shingle_sets(shift)


def estimate_similarities(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    return hyperminhash.estimate_jaccard(
        left.registers(), left.sizes, right.registers(), right.sizes
    )


def test_shingle_sets_contain_distinct_lowercase_word_shingles():
    shingle_sets = ShingleSets.of(
        pa.array(
            ["", "A b", " a\tB\n", "a a a a a a a", "É b", "é b", "1 2 3 4 5 6", " "]
        ),
        5,
    )
    assert shingle_sets.sizes.tolist() == [0, 1, 1, 1, 1, 1, 2, 0]
    assert (
        shingle_sets.digests()[1] == shingle_sets.digests()[2]
        and shingle_sets.digests()[4] != shingle_sets.digests()[5]
    )


@pytest.mark.parametrize("shift", [1, 10, 200])
def test_pairs_at_threshold_pass_jaccard_and_lsh_filters_at_any_length(shift):
    left, right = make_overlapping_sets(9 * shift + 4, shift, 300)
    assert np.array_equal(left.intersections(right), np.eye(300) * 8 * shift)
    estimates = estimate_similarities(left, right).diagonal()
    assert estimates.mean() == pytest.approx(
        0.8, abs=0.01
    ) and estimates.min() >= hyperminhash.min_jaccard_estimate(0.8)
    shared_bands = (
        hyperminhash.compute_lsh_bands(left.registers())
        == hyperminhash.compute_lsh_bands(right.registers())
    ).sum(axis=1)
    assert shared_bands.min() >= hyperminhash.min_shared_bands(0.8)


def test_jaccard_estimate_corrects_for_random_collisions_between_disjoint_sets():
    left, right = make_overlapping_sets(1500, 1500, 200)
    collision_rate = (left.registers()[:, None] == right.registers()).mean()
    assert (
        collision_rate > 1e-4
        and abs(estimate_similarities(left, right).mean()) < collision_rate / 5
    )


def test_sample_data_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        queries.near_duplicates(spark, str(data_dir)),
        connect_duckdb(data_dir),
        NEAR_DUPLICATES_SQL,
    )


def test_finds_all_matches_in_chains_dense_clusters_and_shared_prefix_texts(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    words = generate_text(2, 400).split()
    prefix = generate_text(3, 80)
    cluster_texts = [
        replace_words(base_text, *rng.sample(range(0, 150, 12), rng.randint(2, 4)))
        for _ in range(120)
    ]
    chain_texts = [" ".join(words[start : start + 100]) for start in range(0, 150, 6)]
    shared_prefix_texts = [
        f"{prefix} {generate_text(100 + i // 2, 5 + i // 4)} {i}" for i in range(100)
    ]
    numbers = [str(i) for i in range(24)]
    threshold_texts = [" ".join(numbers), " ".join(numbers[:21]), " ".join(numbers[4:])]
    texts = [
        *cluster_texts,
        *chain_texts,
        *shared_prefix_texts,
        *threshold_texts,
        *[generate_text(4, 30)] * 120,
        None,
        "",
        " ",
        "Hi there",
        "hi  THERE",
    ]
    docs_df = documents(spark, enumerate(rng.sample(texts, len(texts))))
    duplicates_df = find_near_duplicates(
        docs_df, SimilarityConfig(0.85, block_shingles=15_000)
    )
    assert_matches_sql(
        duplicates_df.drop("text_hash"),
        create_duckdb_connection(docs_df),
        NEAR_DUPLICATES_SQL,
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (30, "twice"),
            (30, "twice"),
            (31, replace_words(generate_text(6, 30_000), 5, 500)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 6, 7, -5, 9, 9, None, 30]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(0.3)
