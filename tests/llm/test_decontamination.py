"""Test SimHash fingerprints, the Hamming index and leak detection against brute-force references."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shopstrata.llm import queries, simhash
from shopstrata.llm.decontamination import (
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from shopstrata.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def make_benchmark_df(spark, rows):
    return (
        create_local_df(spark, rows, "item_id long, text string")
        .coalesce(1)
        .withColumn("words", F.lit(1))
    )


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.upper())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_fingerprint_is_bitwise_majority_of_window(spark):
    rng = random.Random(0)
    features = [to_signed_int64(rng.getrandbits(64)) for _ in range(40)]

    def compute_simhash(window: list[int]) -> int:
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in window) > len(window)
            )
        )

    df = create_local_df(spark, [(features,), ([],)], "features array<long>")
    windows = [
        (start, width) for width in (3, 15, 31) for start in range(0, 41 - width, 2)
    ]
    expected = [
        (start, width, compute_simhash(features[start : start + width]))
        for start, width in windows
    ]
    assert_rows(
        simhash.compute_window_fingerprints(df, [3, 15, 31], stride=2), expected
    )


@pytest.mark.parametrize(("blocks", "radius"), [(3, 5), (4, 3), (4, 7)])
def test_fingerprints_within_hamming_radius_share_join_key(spark, blocks, radius):
    rng = random.Random(radius)
    originals = [rng.getrandbits(64) for _ in range(500)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in originals
    ]
    schema = "id int, width int, fingerprint long"
    left_df, right_df = (
        create_local_df(
            spark,
            [(i, 7, to_signed_int64(value)) for i, value in enumerate(fingerprints)],
            schema,
        )
        for fingerprints in (originals, perturbed)
    )
    matched_df = simhash.with_block_keys(left_df, blocks).join(
        simhash.with_probe_keys(right_df, blocks, radius), ["id", "key"]
    )
    assert len({row.id for row in matched_df.collect()}) == 500


@pytest.mark.parametrize("max_passes", [6, 1], ids=["broadcast in parts", "shuffled"])
def test_finds_leaks_across_lengths_positions_and_small_edits(spark, max_passes):
    items = {
        length: generate_text(1000 + length, length) for length in [*range(5, 70), 300]
    }
    texts, expected = [], set()
    for length, item in items.items():
        variants = [
            item,
            f"{generate_text(length, 8)} {item}",
            f"{generate_text(length, 7)} {item.upper().replace(' ', '!\n')} end",
        ]
        if length >= 30:
            words = item.split()
            variants += [
                f"a {replace_words(item, length // 2)} z",
                " ".join([*words[:14], "added", *words[14:]]),
            ]
        expected |= {(len(texts) + i, length) for i in range(len(variants))}
        texts += [
            *variants,
            " ".join(item.split()[: length // 2]),
            " ".join(reversed(item.split())),
        ]
    config = LeakSearchConfig(index_rows=100_000, max_passes=max_passes)
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, items.items()),
        config,
    )
    actual = {(row.doc_id, row.item_id): row for row in leaks_df.collect()}
    assert set(actual) == expected
    assert (actual[1, 5].similarity, actual[1, 5].first_word) == (1.0, 8)


def test_downweights_boilerplate_shared_by_many_items(spark):
    template = generate_text(1, 40)
    items = [
        (item_id, f"{template} {generate_text(item_id, 6)}") for item_id in range(2, 40)
    ]
    docs_df = documents(
        spark, [(1, f"{template} {generate_text(99, 6)}"), (2, items[0][1])]
    )
    assert_rows(
        flag_leaks(docs_df, make_benchmark_df(spark, items)),
        [(1, False, 0, 0.0), (2, True, 1, 1.0)],
    )


def test_drops_edge_case_rows_only_if_their_text_is_contaminated(spark):
    suffix = " ".join(generate_text(6, 30_000).split()[-20:])
    items = [(1, None), (2, "?!"), (3, "one"), (4, "ka"), (None, generate_text(10, 40))]
    items += [(5, suffix), (5, suffix), (6, generate_text(11, 40))]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    contaminated_texts = [
        "One",
        generate_text(10, 40),
        generate_text(11, 40),
        generate_text(6, 30_000),
    ]
    expected = [
        tuple(row) for row in docs_df.collect() if row.text not in contaminated_texts
    ]
    assert_rows(drop_leaks(docs_df, make_benchmark_df(spark, items)), expected)


def test_empty_tables_have_no_leaks(spark):
    assert_rows(
        flag_leaks(
            documents(spark, [(1, generate_text(1, 9))]), make_benchmark_df(spark, [])
        ),
        [(1, False, 0, 0.0)],
    )
    assert_rows(
        flag_leaks(
            documents(spark, []), make_benchmark_df(spark, [(1, generate_text(1, 9))])
        ),
        [],
    )


def test_sample_contamination_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.01"
    item_shingles = [
        shingles(text) for (text,) in read_sample_rows(folder, "benchmark", "text")
    ]
    doc_shingles = {
        doc_id: shingles(text)
        for doc_id, text in read_sample_rows(folder, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, sum(len(item & doc) >= 0.8 * len(item) for item in item_shingles))
        for doc_id, doc in doc_shingles.items()
    ]
    assert any(n_items for _, n_items in expected)
    assert_rows(
        queries.benchmark_contamination(spark, str(folder)).select("doc_id", "n_items"),
        expected,
    )
