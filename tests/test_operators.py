"""Tests for the distributed operators against simple single-process reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopstrata.operators import cooccurrence, ledger
from shopstrata.operators.components import connected_components
from shopstrata.operators.cooccurrence import find_frequent_pairs
from shopstrata.operators.group_statistics import compute_medians, compute_modes
from shopstrata.operators.joins import as_of_join, join_null_safe, lookup_join
from shopstrata.operators.ranking import rank_descending
from shopstrata.scratch import materialize
from shopstrata.session import create_local_df
from tests.support import assert_rows, session_settings, parse_utc


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = create_local_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value int"
    )
    lookup_df = create_local_df(
        spark, [("a", "x"), ("c", "y"), (None, "z")], "key string, label string"
    )
    assert_rows(lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(spark):
    left_df = create_local_df(spark, [(None, 1), ("", 2)], "key string, x int")
    right_df = create_local_df(spark, [(None, 3), ("a", 4)], "key string, y int")
    assert_rows(
        join_null_safe(left_df, right_df, ["key"], "full"),
        [(None, 1, 3), ("", 2, None), ("a", None, 4)],
    )


def test_as_of_join(spark, chance):
    def step_to_timestamp(step: int):
        return parse_utc("2024-01-01") + timedelta(days=6 * step)

    versions = [
        (key, step_to_timestamp(step), step)
        for key in "abc"
        for step in chance.sample(range(20, 80), 9)
    ]
    events = [
        (chance.choice("aaabcd"), step_to_timestamp(chance.randrange(100)), event_id)
        for event_id in range(400)
    ]
    expected = []
    for key, event_time, event_id in events:
        if steps := [step for version_key, _, step in versions if version_key == key]:
            expected.append(
                (
                    event_id,
                    max(
                        (
                            step
                            for step in steps
                            if step_to_timestamp(step) <= event_time
                        ),
                        default=min(steps),
                    ),
                )
            )
    events_with_nulls = [(None, step_to_timestamp(1), -1), ("a", None, -2)]
    joined_df = as_of_join(
        create_local_df(
            spark, events + events_with_nulls, "key string, at timestamp, number int"
        ),
        create_local_df(spark, versions, "key string, since timestamp, step int"),
        "key",
        "at",
        "since",
    )
    assert_rows(joined_df.select("number", "step"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    random_edges = [
        (chance.randrange(2000, 2200), chance.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (5000, 5000)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        component_by_node.update(
            dict.fromkeys(
                component_by_node[src] | component_by_node[dst],
                component_by_node[src] | component_by_node[dst],
            )
        )

    actual = defaultdict(list)
    edges_df = create_local_df(spark, [*edges, (7, None)], "node int, neighbour int")
    for node, component_id in connected_components(edges_df).collect():
        actual[component_id].append(node)
    assert all(component_id in nodes for component_id, nodes in actual.items())
    expected = {
        tuple(sorted(component))
        for component in component_by_node.values()
        if len(component) > 1
    }
    assert {tuple(sorted(nodes)) for nodes in actual.values()} == expected


def test_frequent_pairs_match_brute_force_counts(spark, chance):
    baskets = [
        sorted(chance.sample(range(60), size))
        for size in [55, 30, 30, *chance.choices(range(1, 6), k=80)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows(
        find_frequent_pairs(
            create_local_df(spark, basket_items, "basket int, item int"),
            items_per_block=4,
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


def test_frequent_pairs_avoid_pair_explosion_for_huge_basket(spark):
    huge_basket_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    basket_items_df = materialize(
        huge_basket_df.union(
            create_local_df(spark, [(1, 7), (1, 8)], huge_basket_df.schema)
        )
    )
    assert_rows(find_frequent_pairs(basket_items_df), [(7, 8, 2, 2, 2)])


@pytest.mark.parametrize("max_values", [3, 100_000])
def test_medians_are_exact_with_and_without_range_narrowing(spark, chance, max_values):
    groups = {
        "even": [chance.uniform(-90, 90) for _ in range(2000)],
        "odd": [chance.uniform(-90, 90) for _ in range(2001)],
        "dense with outliers": [
            -90.0,
            90.0,
            *(chance.gauss(12, 1e-7) for _ in range(500)),
        ],
        "two camps": [1.0] * 50 + [3.0] * 50,
        "constant": [4.5] * 100,
        "single": [-2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(
        spark, [*rows, ("no values", None), (None, 1.0)], "key string, x double"
    )
    actual = compute_medians(materialize(df), "key", ["x"], max_values).collect()
    assert dict(actual) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_modes_break_ties_by_smallest_value(spark):
    rows = [
        (1, "b", "z"),
        (1, "a", "z"),
        (1, None, "y"),
        (1, None, None),
        (2, None, "x"),
    ]
    df = create_local_df(spark, rows, "key int, x string, y string")
    assert_rows(compute_modes(df, "key", ["x", "y"]), [(1, "a", "z"), (2, None, "x")])


def test_tied_amounts_get_same_rank(spark, chance):
    amounts = (
        [round(chance.lognormvariate(3, 3), 2) for _ in range(300)]
        + [0.0] * 40
        + [-5.0, -5.0, -0.01, 1e300]
    )
    ranked_df = rank_descending(
        create_local_df(spark, zip(amounts), "amount double"), "amount", "rank"
    )
    assert_rows(
        ranked_df,
        [(amount, 1 + sum(other > amount for other in amounts)) for amount in amounts],
    )


@pytest.mark.parametrize("mistake", [0.1, 1 / 3, 1e300, float("inf"), float("nan")])
def test_ledger_retraction_cancels_amount_exactly(spark, mistake):
    first_batch = [
        ("kept", 0.2, 1),
        ("kept", 0.125, 1),
        ("kept", mistake, 1),
        ("blank", mistake, 1),
        ("gone", mistake, 1),
    ]
    second_batch = [
        ("kept", mistake, -1),
        ("blank", mistake, -1),
        ("blank", None, 1),
        ("gone", mistake, -1),
    ]
    first_entries_df, second_entries_df = (
        ledger.entries(
            create_local_df(spark, rows, "key string, paid double, _sign int"),
            ["key"],
            {"x": F.col("paid")},
        )
        for rows in (first_batch, second_batch)
    )
    balances = ledger.aggregate_balances(
        first_entries_df.union(second_entries_df), ["key"], ["x"]
    ).collect()
    assert sorted(map(tuple, balances)) == [
        ("blank", 1, 0, None),
        ("kept", 2, 2, 0.2 + 0.125),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_pair_generation_avoids_partition_skew_for_large_basket(spark, broadcast_limit):
    basket_items_df = materialize(
        spark.range(4000).selectExpr(
            "1 AS basket", "id AS item", "2 AS baskets", "2 AS largest"
        )
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        pairs_df = cooccurrence._generate_item_pairs(
            basket_items_df, cooccurrence.ITEMS_PER_BLOCK
        )
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 4000 * 3999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
