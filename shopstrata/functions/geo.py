"""Coordinate validation and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are in range and not (0, 0), which geocoders return for unknown addresses."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs, or null if a coordinate is null."""

    def haversine(axis: str) -> Column:
        return F.sin(F.radians(destination[axis] - origin[axis]) / 2) ** 2

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    # Clamp to 1: floating-point error can push the value for antipodal points outside the domain of asin.
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
