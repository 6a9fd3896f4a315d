"""Distances on a spherical Earth. Angles are in degrees and distances in metres."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth.
EARTH_RADIUS_M = 6_371_000.0

Formula = Literal["standard", "one_cosine"]


def great_circle_distance_m(
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
    formula: Formula = "standard",
) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null.

    ``one_cosine`` omits the cosine of the second latitude. It is asymmetric, overestimates the
    distance, and exists only for comparison with legacy results computed that way.
    """
    if formula not in ("standard", "one_cosine"):
        raise ValueError(f"formula must be 'standard' or 'one_cosine', not {formula!r}")
    cos_lat_factor = F.cos(F.radians(lat1))
    if formula == "standard":
        cos_lat_factor = cos_lat_factor * F.cos(F.radians(lat2))
    hav_angle = _haversine(lat2 - lat1) + cos_lat_factor * _haversine(lon2 - lon1)
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))
    # least() skips nulls, so a missing coordinate would otherwise yield the antipodal distance.
    return F.when(
        ~F.isnan(F.coalesce(lat1 + lon1 + lat2 + lon2, F.lit(math.nan))), distance
    )


def to_millimetres(distance_m: Column) -> Column:
    """Round to whole millimetres so floating-point error does not break ties between distances."""
    return F.floor(distance_m * 1000 + 0.5)


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length through the Earth."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def has_valid_position() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range; null or false if one is null."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
