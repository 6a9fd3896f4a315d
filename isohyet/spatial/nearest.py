"""Exact k-nearest-neighbour search, with no distance limit and no assumption about density.

1. Sort queries and targets along a space-filling curve. The targets adjacent to a query on the
   curve give a search radius (``reach``) that always contains its nearest targets and is usually
   tight.
2. Explode each query to the candidate cubes within its radius, at a grid level suited to that
   radius: metres in a city, thousands of kilometres in mid-ocean.
3. If the candidate cubes contain too many targets, as when a whole region has no local targets,
   subdivide the dense cubes. The bounding boxes of the smaller cubes tighten the radius and allow
   most of them to be pruned.
4. Compute distances and ranks only for the targets in the remaining cubes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.sphere import EARTH_RADIUS_M, to_millimetres
from isohyet.joins import lookup_join
from isohyet.operators.networks import stations_in_network
from isohyet.spatial.cubes import (
    AXES,
    LEVEL_RATIO,
    LEVEL_SIDES_M,
    TOLERANCE_M,
    cube_summaries,
    z_order_index,
    explode_nearby_cubes,
    explode_overlapping_cubes,
    explode_levels,
    length,
    with_cartesian,
)
from isohyet.spatial.distances import suffix_non_key_columns, with_distance
from isohyet.spatial.sites import (
    LOCATION_KEY,
    first_n_per_location,
    normalized_station_sites,
)
from isohyet.workspace import ScratchSpace, materialize

# Cubes with more targets than this are dense. They are subdivided until, in total, dense cubes
# contribute at most this many candidates per query.
DENSE_CUBE_THRESHOLD = 256


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest other sites for each site, with their rank in ``place``."""
    sites = materialize(normalized_station_sites(stations))
    return _nearest_excluding_self(sites, sites, k)


def nearest_network_member(stations: DataFrame, network: str = "GSN") -> DataFrame:
    """Return each site with the nearest other site in ``network``, or nulls if there is none."""
    sites = materialize(normalized_station_sites(stations))
    member_ids = stations_in_network(stations, network).select("station_id").distinct()
    nearest = _nearest_excluding_self(
        sites, sites.join(member_ids, "station_id", "left_semi"), 1
    )
    return sites.select("station_id").join(nearest.drop("place"), "station_id", "left")


def nearest_targets(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    on: Sequence[str] = (),
    crowded_targets: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Return the ``k`` nearest targets with matching ``on`` keys for each distinct query location.

    Both sides need ``latitude`` and ``longitude``, and targets need a unique ``station_id``. The
    result has the ``on`` keys, the query location, ``place``, ``neighbour_id`` and ``distance_m``.
    """
    query_keys = [*on, *LOCATION_KEY]
    cube_keys = ["cube", *on]
    eligible_targets = first_n_per_location(
        targets.select(*query_keys, "station_id"), k, on
    )
    all_points = eligible_targets.unionByName(
        queries.select(*query_keys).distinct(), allowMissingColumns=True
    )
    with_radius = materialize(_with_search_radius(with_cartesian(all_points), k, on))
    target_points = with_radius.filter(F.col("station_id").isNotNull()).drop("reach")
    query_points = with_radius.filter(F.col("station_id").isNull()).drop("station_id")

    with_side = query_points.withColumn(
        "side", _level_side(F.col("reach") * 2 * LEVEL_RATIO)
    )
    query_cubes = explode_nearby_cubes(with_side, F.col("reach"), F.col("side")).drop(
        "side"
    )
    query_cubes = _subdivide_dense_cubes(
        query_cubes, query_points, target_points, k, on, crowded_targets
    )

    # Force a sort-merge join: the planner misses the per-level fan-out and would broadcast too much.
    target_cubes = suffix_non_key_columns(
        explode_levels(target_points), "b", cube_keys
    ).hint("merge")
    chord_distance = length(F.col(axis) - F.col(f"{axis}_b") for axis in AXES)
    candidates = with_distance(
        query_cubes.join(target_cubes, cube_keys).filter(
            chord_distance <= F.col("reach")
        ),
        lat1="latitude",
        lon1="longitude",
        lat2="latitude_b",
        lon2="longitude_b",
    ).select(*query_keys, F.col("station_id_b").alias("neighbour_id"), "distance_m")
    distance_window = Window.partitionBy(*query_keys).orderBy(
        to_millimetres(F.col("distance_m")), "neighbour_id"
    )
    ranked = candidates.withColumn("place", F.row_number().over(distance_window))
    return ranked.filter(F.col("place") <= k).select(
        *query_keys, "place", "neighbour_id", "distance_m"
    )


def _nearest_excluding_self(sites: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Find ``k + 1`` neighbours once per location, then keep ``k`` per site, excluding itself."""
    ranking = F.sort_array(
        F.collect_list(F.struct("place", "neighbour_id", "distance_m"))
    )
    rankings = (
        nearest_targets(sites, targets, k + 1)
        .groupBy(*LOCATION_KEY)
        .agg(ranking.alias("ranking"))
    )
    neighbours = F.filter(
        "ranking", lambda entry: entry.neighbour_id != F.col("station_id")
    )
    return (
        lookup_join(sites, rankings, LOCATION_KEY, "inner")
        .select(
            "station_id",
            F.posexplode(F.slice(neighbours, 1, k)).alias("index", "entry"),
        )
        .select(
            "station_id",
            (F.col("index") + 1).alias("place"),
            "entry.neighbour_id",
            "entry.distance_m",
        )
    )


def _with_search_radius(points: DataFrame, k: int, on: Sequence[str]) -> DataFrame:
    """Add ``reach``: the k-th smallest distance to the k targets on either side in Z-order.

    Each task sees only its own range partition of the curve. Any k targets give a valid upper
    bound, so partition boundaries only loosen the radius slightly. With fewer than k targets, the
    radius covers the whole Earth.
    """
    curve_window = Window.partitionBy("stretch", *on).orderBy("curve")
    target = F.when(F.col("station_id").isNotNull(), F.struct(*AXES))
    adjacent_targets = {
        f"{direction}_{offset}": F.expr(
            f"{direction}(target, {offset}) IGNORE NULLS"
        ).over(curve_window)
        for direction in ("lag", "lead")
        for offset in range(1, k + 1)
    }
    squared_distances = (
        " + ".join(f"pow({name}.{axis} - {axis}, 2)" for axis in AXES)
        for name in adjacent_targets
    )
    distances = (
        F.least(F.sqrt(F.expr(expr)), F.lit(2 * EARTH_RADIUS_M))
        for expr in squared_distances
    )
    return (
        points.withColumns({"curve": z_order_index(), "target": target})
        .repartitionByRange(*on, "curve")
        .withColumn("stretch", F.spark_partition_id())
        .withColumns(adjacent_targets)
        .withColumn("reach", F.sort_array(F.array(*distances))[k - 1] + TOLERANCE_M)
        .select(*points.columns, "reach")
    )


def _subdivide_dense_cubes(
    visits: DataFrame,
    query_points: DataFrame,
    target_points: DataFrame,
    k: int,
    on: Sequence[str],
    crowded_targets: int,
) -> DataFrame:
    """Subdivide dense cubes in ``visits`` (query-cube pairs) while they yield too many candidates."""
    query_keys = [*on, *LOCATION_KEY]
    cube_keys = ["cube", *on]
    is_dense = (F.col("n_points") > max(crowded_targets, k)) & (
        F.col("side") > LEVEL_SIDES_M[-1]
    )

    def exceeds_candidate_limit(candidate_cubes: DataFrame) -> bool:
        n_candidates = (
            candidate_cubes.filter(is_dense).agg(F.sum("n_points")).first()[0]
        )
        return (
            n_candidates is not None
            and n_candidates > crowded_targets * query_points.count()
        )

    cube_stats = cube_summaries(target_points, on)
    if not exceeds_candidate_limit(lookup_join(visits, cube_stats, cube_keys, "inner")):
        return visits
    with ScratchSpace() as scratch:
        cube_stats = scratch.hold(cube_stats)
        candidate_cubes = scratch.hold(
            _prune_candidate_cubes(visits.join(cube_stats, cube_keys), query_keys, k)
        )
        while exceeds_candidate_limit(candidate_cubes):
            subdivided = _smaller_cubes(
                candidate_cubes.filter(is_dense), query_keys
            ).join(cube_stats, cube_keys)
            refined = _prune_candidate_cubes(
                candidate_cubes.filter(~is_dense).unionByName(subdivided), query_keys, k
            )
            candidate_cubes = scratch.replace(candidate_cubes, refined)
        return materialize(candidate_cubes)


def _prune_candidate_cubes(
    visits: DataFrame, query: Sequence[str], k: int
) -> DataFrame:
    """Tighten each query's radius using its cubes' bounding boxes, and drop cubes outside it."""
    upper_bound = F.min(F.when(F.col("n_points") >= k, _max_distance_to_box())).over(
        Window.partitionBy(*query)
    )
    tightened = visits.withColumn("reach", F.least("reach", upper_bound + TOLERANCE_M))
    return tightened.filter(_min_distance_to_box() <= F.col("reach"))


def _smaller_cubes(visits: DataFrame, query: Sequence[str]) -> DataFrame:
    """Replace each candidate cube with the smaller cubes that overlap its bounding box.

    Grid levels too coarse to split the box are skipped.
    """
    extent = F.greatest(
        *(F.col(f"high_{axis}") - F.col(f"low_{axis}") for axis in AXES)
    )
    resized = visits.withColumn(
        "side", F.least(_level_side(extent), F.col("side") / LEVEL_RATIO)
    )
    low = [F.greatest(f"low_{axis}", F.col(axis) - F.col("reach")) for axis in AXES]
    high = [F.least(f"high_{axis}", F.col(axis) + F.col("reach")) for axis in AXES]
    subdivided = explode_overlapping_cubes(
        resized.drop("cube"), low, high, F.col("side")
    )
    return subdivided.select(*query, *AXES, "reach", "cube")


def _level_side(size: Column) -> Column:
    """Return the largest grid level's side length not above ``size``, or else the finest level's."""
    fitting_sides = (F.when(size >= side, side) for side in LEVEL_SIDES_M[:-1])
    return F.coalesce(*fitting_sides, F.lit(LEVEL_SIDES_M[-1]))


def _min_distance_to_box() -> Column:
    """Return a lower bound on the distance from the query to any target in the bounding box."""
    return length(F.expr(f"greatest(low_{a} - {a}, {a} - high_{a}, 0D)") for a in AXES)


def _max_distance_to_box() -> Column:
    """Return an upper bound on the distance from the query to any target in the bounding box."""
    return length(F.expr(f"greatest({a} - low_{a}, high_{a} - {a})") for a in AXES)
