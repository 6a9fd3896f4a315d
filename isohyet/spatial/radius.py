"""Spatial joins that find all pairs of points within a given distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.sphere import to_millimetres
from isohyet.joins import TILE_ROWS, tiled_join
from isohyet.spatial.cubes import (
    AXES,
    TOLERANCE_M,
    explode_nearby_cubes,
    length,
    cube_key,
    with_cartesian,
)
from isohyet.spatial.distances import (
    PAIR_ID_RENAMES,
    suffix_non_key_columns,
    with_pair_distance,
)
from isohyet.spatial.sites import station_sites
from isohyet.workspace import materialize

# With cubes three search radii wide, a point is replicated to 4.6 on average and eight at most.
_SIDE_TO_RADIUS_RATIO = 3


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_m: Column | float,
    on: Sequence[str] = (),
    tiled: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join rows that have matching ``on`` keys and are at most ``radius_m`` apart.

    Both sides need ``latitude`` and ``longitude``. The result has the join keys, the other left
    columns suffixed ``_a``, the other right columns suffixed ``_b``, and ``distance_m``. The radius
    may be an expression over ``on``. Left rows are replicated to nearby cubes, so pass the smaller
    side as ``left``. Set ``tiled`` to handle skew when both sides can be dense in the same area.
    """
    search_radius = radius_m + TOLERANCE_M
    cube_side = search_radius * _SIDE_TO_RADIUS_RATIO
    join_keys = ["cube", *on]
    left_cubes = suffix_non_key_columns(
        explode_nearby_cubes(with_cartesian(left), search_radius, cube_side),
        "a",
        join_keys,
    )
    right_cubes = suffix_non_key_columns(
        with_cartesian(right).withColumn("cube", cube_key(cube_side)), "b", join_keys
    )
    if tiled:
        candidates = tiled_join(left_cubes, right_cubes, join_keys, tile_rows)
    else:
        candidates = left_cubes.join(right_cubes, join_keys)
    chord_distance = length(F.col(f"{axis}_a") - F.col(f"{axis}_b") for axis in AXES)
    return (
        with_pair_distance(candidates.filter(chord_distance <= search_radius))
        .filter(
            to_millimetres(F.col("distance_m"))
            <= to_millimetres(F.lit(radius_m).cast("double"))
        )
        .drop("cube", *(f"{axis}_{suffix}" for axis in AXES for suffix in "ab"))
    )


def station_pairs_within_radius(stations: DataFrame, radius_m: float) -> DataFrame:
    """Return each unique pair of sites at most ``radius_m`` apart, with the lower id first."""
    sites = materialize(station_sites(stations))
    return (
        join_within_radius(sites, sites, radius_m, tiled=True)
        .withColumnsRenamed(PAIR_ID_RENAMES)
        .filter(F.col("station_a") < F.col("station_b"))
        .select("station_a", "station_b", "distance_m")
    )
