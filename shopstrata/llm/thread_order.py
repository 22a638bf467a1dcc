"""Order rows within groups of any size using only DataFrame operations, without loading a whole group in one task.

Each row has a ``place``: a unique sequence number that increases within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.operators.joins import join_null_safe, union_all
from shopstrata.scratch import materialize

# Groups are partitioned into segments of 2 ** SEGMENT_BITS sequence numbers.
SEGMENT_BITS = 8

_HOPS_PER_ROUND = 3


def with_previous_eligible(
    df: DataFrame, keys: Sequence[str], is_eligible: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the ``place`` of the nearest preceding eligible row with the same keys, or null."""
    segmented_df = df.withColumns(
        {
            "segment": F.shiftright("place", SEGMENT_BITS),
            name: F.when(is_eligible, F.col("place")),
        }
    )
    row_window = (
        Window.partitionBy(*keys, "segment")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    segment_window = (
        Window.partitionBy(*keys)
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_max_df = segmented_df.groupBy(*keys, "segment").agg(
        F.max(name).alias("latest")
    )
    prefix_max_df = segment_max_df.select(
        *keys, "segment", F.max("latest").over(segment_window).alias("carried")
    ).dropna(subset="carried")
    joined_df = join_null_safe(
        segmented_df.withColumn(name, F.max(name).over(row_window)),
        prefix_max_df,
        [*keys, "segment"],
        "left",
    )
    return joined_df.withColumn(name, F.coalesce(name, "carried")).drop(
        "segment", "carried"
    )


def depth_first_positions(nodes_df: DataFrame) -> DataFrame:
    """Return the zero-based preorder ``position`` of each ``place`` in its ``tree``, visiting older children first.

    ``parent`` is the parent's ``place``, or null for a tree's single root. An Euler tour enters and exits every node
    once, and each step is derived from a node's parent, previous sibling and last child. Pointer jumping then counts
    the nodes entered so far, in O(log n) rounds for a tree of n nodes (Tarjan and Vishkin's Euler tour technique).
    """
    last_children_df = nodes_df.groupBy(F.col("parent").alias("place")).agg(
        F.max("place").alias("last_child")
    )
    links_df = with_previous_eligible(
        nodes_df, ["tree", "parent"], F.lit(True), "sibling"
    ).join(last_children_df, "place", "left")
    links_df = join_null_safe(
        links_df,
        nodes_df.groupBy("tree").agg((2 * F.count("*")).alias("n_steps")),
        ["tree"],
        "inner",
    )
    # Step 2 * place enters a node, and step 2 * place + 1 exits it.
    euler_tour_expr = """stack(2,
        2 * place, coalesce(2 * sibling + 1, 2 * parent), 1L,
        2 * place + 1, coalesce(2 * last_child + 1, 2 * place), 0L) AS (step, back, entered)"""
    steps_df = materialize(links_df.selectExpr("n_steps", euler_tour_expr))
    jump_distance = 1
    finished_dfs = []
    while not finished_dfs or not steps_df.isEmpty():
        predecessors_df = steps_df.selectExpr(
            "step AS back", "back AS further", "entered AS before"
        )
        for _ in range(_HOPS_PER_ROUND):
            steps_df = steps_df.join(predecessors_df, "back", "left").selectExpr(
                "n_steps",
                "step",
                "further AS back",
                "entered + coalesce(before, 0) AS entered",
            )
        steps_df = materialize(steps_df)
        jump_distance = jump_distance * (_HOPS_PER_ROUND + 1)
        finished_dfs.append(steps_df.filter(F.col("n_steps") <= jump_distance))
        steps_df = steps_df.filter(F.col("n_steps") > jump_distance)
    return (
        union_all(finished_dfs)
        .filter("step % 2 = 0")
        .selectExpr("step DIV 2 AS place", "entered - 1 AS position")
    )
