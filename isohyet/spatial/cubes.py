"""A 3D grid index whose cells (cubes) serve as spatial join keys.

Unlike a latitude/longitude grid, it needs no special handling at the poles or the antimeridian.
Chord distance never exceeds great-circle distance and sorts pairs in the same order, so a 3D search
finds every match on the surface.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.sphere import EARTH_RADIUS_M

AXES = ("x", "y", "z")

# Added to every search radius to cover floating-point error and rounding to millimetres.
TOLERANCE_M = 0.002

# Hierarchical grid, from one cube enclosing the Earth down to four-metre cubes. Dividing by
# power-of-two side lengths is exact, so each cube has exactly one parent in the level above.
LEVEL_RATIO = 4
LEVEL_SIDES_M = tuple(2.0**24 / LEVEL_RATIO**level for level in range(12))


def with_cartesian(points: DataFrame) -> DataFrame:
    """Add Cartesian coordinates ``x``, ``y`` and ``z`` in metres, offset to be non-negative."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return points.withColumns(
        {axis: (u + 1) * EARTH_RADIUS_M for axis, u in zip(AXES, unit_vector)}
    )


def centroid_aggs() -> list[Column]:
    """Return aggregates for the ``latitude`` and ``longitude`` of the points' 3D centroid."""
    x, y, z = (F.avg(axis) - EARTH_RADIUS_M for axis in AXES)
    return [
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("latitude"),
        F.degrees(F.atan2(y, x)).alias("longitude"),
    ]


def cube_indices(side: Column | float) -> list[Column]:
    """Return the three grid indices of the cube containing a point."""
    return [F.floor(F.col(axis) / side) for axis in AXES]


def z_order_index() -> Column:
    """Return a point's Z-order (Morton) index, which tends to sort nearby points together.

    Parsing an index's binary digits as octal spaces them three bits apart for interleaving.
    Eight-metre cubes have 21-bit indices, so all three fit in a long.
    """
    x, y, z = (F.conv(F.bin(index), 8, 10).cast("long") for index in cube_indices(8.0))
    return x * 4 + y * 2 + z


def cube_key(side: Column | float) -> Column:
    """Return the join key of the cube containing a point.

    Keys are hashes. A collision only adds extra candidates for the distance filter.
    """
    return F.xxhash64(F.lit(side).cast("double"), *cube_indices(side))


def explode_overlapping_cubes(
    df: DataFrame,
    min_corner: Sequence[Column],
    max_corner: Sequence[Column],
    side: Column | float,
) -> DataFrame:
    """Explode each row into one row per ``cube`` that overlaps the given bounding box."""
    index_columns = [f"cube_{axis}" for axis in AXES]
    exploded_indices = (
        F.explode(F.sequence(F.floor(start / side), F.floor(end / side))).alias(name)
        for start, end, name in zip(min_corner, max_corner, index_columns)
    )
    key = F.xxhash64(F.lit(side).cast("double"), *index_columns)
    return df.select("*", *exploded_indices).select(*df.columns, key.alias("cube"))


def explode_nearby_cubes(
    points: DataFrame, radius: Column | float, side: Column | float
) -> DataFrame:
    """Explode each point into one row per ``cube`` that may have a neighbour within ``radius``."""
    centre = [F.col(axis) for axis in AXES]
    return explode_overlapping_cubes(
        points, [c - radius for c in centre], [c + radius for c in centre], side
    )


def explode_levels(points: DataFrame) -> DataFrame:
    """Explode each point into one row per grid level, with its ``side`` and containing ``cube``."""
    points_by_level = points.withColumn("side", F.explode(F.lit(list(LEVEL_SIDES_M))))
    return points_by_level.withColumn("cube", cube_key(F.col("side")))


def cube_summaries(points: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points`` and the bounding box (``low_x`` to ``high_z``) per cube and level."""
    return (
        explode_levels(points)
        .groupBy("cube", *group_keys, "side")
        .agg(
            F.count("*").alias("n_points"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
    )


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(reduce(add, (component * component for component in components)))
