"""Find the closest pairs of stations without a cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.sphere import EARTH_RADIUS_M, to_millimetres
from isohyet.spatial.cubes import (
    AXES,
    TOLERANCE_M,
    cube_summaries,
    length,
    with_cartesian,
)
from isohyet.spatial.distances import PAIR_ID_RENAMES, with_scope
from isohyet.spatial.radius import join_within_radius
from isohyet.spatial.sites import first_n_per_location, normalized_station_sites
from isohyet.workspace import materialize


def closest_station_pair(
    stations: DataFrame,
    within: str | None = "country_code",
    exclude_colocated: bool = True,
) -> DataFrame:
    """Return the closest pair of sites in each group that has one, with no distance limit."""
    return closest_pairs(stations, 1, within, exclude_colocated).drop("place")


def closest_pairs_worldwide(stations: DataFrame, top: int = 100) -> DataFrame:
    """Return the ``top`` closest non-colocated pairs worldwide, with a ``same_country`` flag."""
    same_country = F.substring("station_a", 1, 2) == F.substring("station_b", 1, 2)
    return closest_pairs(stations, top, within=None).withColumn(
        "same_country", same_country
    )


def closest_pairs(
    stations: DataFrame, top: int, within: str | None, exclude_colocated: bool = True
) -> DataFrame:
    """Return the ``top`` closest pairs of sites per ``within`` group, ranked in ``place``.

    Each group first gets a search radius that is guaranteed to contain enough pairs, yet is small
    enough that most sites have no neighbours. Only pairs within that radius are generated.
    """
    scoped_sites = with_scope(normalized_station_sites(stations), stations, within)
    sites = materialize(first_n_per_location(scoped_sites, top + 1, ["scope"]))
    sites_with_radius = sites.join(
        materialize(_compute_search_radii(sites, top)), "scope"
    )
    distance_mm = to_millimetres(F.col("distance_m"))
    pairs = (
        join_within_radius(
            sites_with_radius,
            sites_with_radius,
            F.col("radius_m"),
            ["scope", "radius_m"],
        )
        .withColumnsRenamed(PAIR_ID_RENAMES)
        .filter(F.col("station_a") < F.col("station_b"))
    )
    if exclude_colocated:
        pairs = pairs.filter(distance_mm > 0)
    rank_window = Window.partitionBy("scope").orderBy(
        distance_mm, "station_a", "station_b"
    )
    scope_columns = [F.col("scope").alias(within)] if within else []
    return (
        pairs.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(*scope_columns, "place", "station_a", "station_b", "distance_m")
    )


def _compute_search_radii(sites: DataFrame, n_pairs: int) -> DataFrame:
    """Compute a ``radius_m`` per scope covering ``n_pairs`` non-colocated pairs, or all if fewer.

    Unless a cube's n sites are all colocated, at least n - 1 such pairs lie within the diagonal of
    their bounding box. The radius comes from the finest grid level with enough pairs in total.
    """
    diagonal = length(F.col(f"high_{axis}") - F.col(f"low_{axis}") for axis in AXES)
    guaranteed_pairs = F.when(
        F.col("diagonal") > 2 * TOLERANCE_M, F.col("n_points") - 1
    )
    min_diagonal = F.min(F.when(F.col("n_pairs") >= n_pairs, F.col("diagonal")))
    chord = F.coalesce(min_diagonal, F.max("diagonal")) + TOLERANCE_M
    diameter = 2 * EARTH_RADIUS_M
    return (
        cube_summaries(with_cartesian(sites), ["scope"])
        .withColumn("diagonal", diagonal)
        .groupBy("scope", "side")
        .agg(
            F.sum(guaranteed_pairs).alias("n_pairs"),
            F.max("diagonal").alias("diagonal"),
        )
        .groupBy("scope")
        .agg(
            (diameter * F.asin(F.least(chord / diameter, F.lit(1.0)))).alias("radius_m")
        )
    )
