"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
round merges nodes into a nearby leader chosen by hash, so the graph shrinks by a constant factor regardless of
topology, and a path of length n takes about log n rounds instead of n. Rounds use only aggregations and
lookup joins, so a node's adjacency list is never collected in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``input_edges`` (``node``, ``neighbour``) with its ``component``.

    Each component is identified by one of its own nodes. Nodes with only self-loops are omitted.
    """
    edges = materialize(_simplify_edges(input_edges))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _simplify_edges(
                _relabel(_relabel(edges, "node", leaders), "neighbour", leaders)
            )
        )

    # Compose the mappings in reverse, so the small later ones are joined before the large early ones.
    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    while leader_mappings:
        labels = _relabel(leader_mappings.pop(), "leader", labels)
    return labels.select("node", F.col("leader").alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return (
        edges.filter(F.col("node") != F.col("neighbour")).select(*endpoints).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node within one hop of its lowest-hash neighbour.

    The second hop contracts a star graph in a single round.
    """

    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias("id")
        )

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min(hash_priority("neighbour")).alias("best")
    )
    local_leaders = min_neighbours.select(
        "node", F.least(F.col("best"), hash_priority("node"))["id"].alias("leader")
    )
    return _relabel(
        min_neighbours.select("node", F.col("best.id").alias("leader")),
        "leader",
        local_leaders,
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    replacements = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_replacement")
    )
    joined = lookup_join(df, replacements, column, "left")
    return joined.withColumn(column, F.coalesce("_replacement", column)).select(
        df.columns
    )
