"""Cluster customers into compact delivery zones with weighted k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.scratch import materialize

Position = tuple[float, float]

DEFAULT_NUM_ZONES = 12
SEED = 7
MAX_ITERATIONS = 200
POSITIONS_PER_TASK = 1_000_000

# Clustering has converged once no centroid moves further than this, about 550 metres.
CONVERGENCE_TOLERANCE_DEGREES = 0.005


def cluster_delivery_zones(
    customers: DataFrame, dim_geography: DataFrame, *, zones: int = DEFAULT_NUM_ZONES
) -> DataFrame:
    """Assign each zip prefix that has customers and coordinates to the nearest of ``zones`` centroids.

    Each centroid is the mean position of its zone's customers, and no zone is empty. Zones are numbered from
    south to north. The result is deterministic regardless of input partitioning.
    """
    customer_counts = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.count("*").alias("customer_count"))
    )
    coordinates = dim_geography.select(
        "zip_code_prefix", "latitude", "longitude"
    ).dropna()
    prefixes = materialize(coordinates.join(customer_counts, "zip_code_prefix"))
    assignments = prefixes.withColumn(
        "zone",
        _nearest_centroid(sorted(_fit_centroids(prefixes, zones)) or [(0.0, 0.0)]),
    )
    return assignments.select(
        *prefixes.columns,
        "zone.zone_number",
        "zone.zone_latitude",
        "zone.zone_longitude",
    )


def _fit_centroids(prefixes: DataFrame, zones: int) -> list[Position]:
    coord_cols = ["latitude", "longitude"]
    positions = prefixes.groupBy(*coord_cols).agg(
        F.sum("customer_count").alias("weight")
    )
    count = positions.count()
    if count <= zones:
        return [tuple(row) for row in positions.select(coord_cols).collect()]
    # K-means initialisation samples by partition and row order, so derive both from the values for determinism.
    ordered = positions.repartition(
        math.ceil(count / POSITIONS_PER_TASK), *coord_cols
    ).sortWithinPartitions(*coord_cols)
    k_means = KMeans(
        k=zones,
        seed=SEED,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE_DEGREES,
    )
    model = k_means.fit(
        ordered.select(
            array_to_vector(F.array(*coord_cols)).alias("features"), "weight"
        )
    )
    return _refine_centroids(
        positions,
        [_round_position(centroid) for centroid in model.clusterCenters()],
        zones,
    )


def _refine_centroids(
    positions: DataFrame, centroids: list[Position], zones: int
) -> list[Position]:
    """Continue k-means until it converges with no empty clusters, which MLlib does not guarantee."""
    weighted_means = [
        F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")
        for axis in ("latitude", "longitude")
    ]
    for _ in range(MAX_ITERATIONS):
        zone_means = positions.groupBy(
            _nearest_centroid(centroids)["zone_number"].alias("number")
        ).agg(*weighted_means)
        new_centroids = {
            zone_number: _round_position(mean)
            for zone_number, *mean in zone_means.collect()
        }
        max_shift = max(
            math.dist(mean, centroids[zone_number - 1])
            for zone_number, mean in new_centroids.items()
        )
        if len(new_centroids) == zones and max_shift <= CONVERGENCE_TOLERANCE_DEGREES:
            return centroids
        centroids = sorted(new_centroids.values())
        if len(centroids) < zones:
            cost = _nearest_centroid(centroids)["squared_distance"] * F.col("weight")
            reseed_points = positions.orderBy(
                cost.desc(), "latitude", "longitude"
            ).limit(zones - len(centroids))
            centroids += [
                (row.latitude, row.longitude) for row in reseed_points.collect()
            ]
    raise RuntimeError(f"The zones did not settle in {MAX_ITERATIONS} iterations.")


def _round_position(position: Sequence[float]) -> Position:
    """Round coordinates to remove floating-point noise that depends on summation order."""
    return round(float(position[0]), 9), round(float(position[1]), 9)


def _nearest_centroid(centroids: Sequence[Position]) -> Column:
    candidates = [
        F.struct(
            (
                (F.col("latitude") - latitude) ** 2
                + (F.col("longitude") - longitude) ** 2
            ).alias("squared_distance"),
            F.lit(latitude).alias("zone_latitude"),
            F.lit(longitude).alias("zone_longitude"),
            F.lit(zone_number).alias("zone_number"),
        )
        for zone_number, (latitude, longitude) in enumerate(centroids, start=1)
    ]
    return F.array_min(F.array(*candidates))
