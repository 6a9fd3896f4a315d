"""Thin a network to well-spaced stations, so that dense areas do not dominate a mean.

The result matches a greedy scan of the sites from longest record to shortest, keeping each site
that has no kept site nearby. Each decision depends only on nearby higher-priority sites, so in each
pass all tiles process their top sites in parallel (after Blelloch, Fineman and Shun, "Greedy
Sequential Maximal Independent Set and Matching are Parallel on Average", 2012). Sites that exceed a
tile's limit or cannot be resolved within it are deferred to the next pass, until none remain.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.sphere import EARTH_RADIUS_M, chord_length_m
from isohyet.kernels import thin_tile_sites
from isohyet.operators.inventory import station_year_span
from isohyet.operators.rows import union_extracts
from isohyet.spatial.cubes import (
    TOLERANCE_M,
    explode_nearby_cubes,
    cube_key,
    with_cartesian,
)
from isohyet.spatial.radius import join_within_radius
from isohyet.spatial.sites import LOCATION_KEY, station_sites
from isohyet.workspace import ScratchSpace, materialize

# Maximum sites per tile in one pass. Spark applies limits of up to 1000 before the shuffle.
SITES_PER_TILE = 1000

_MIN_TILE_SIDE_IN_SPACINGS = 16


def thin_stations(
    stations: DataFrame,
    inventory: DataFrame,
    spacing_m: float = 10_000.0,
    sites_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Return each site with its ``record_years``, a ``kept`` flag and its representative site.

    Kept sites are more than ``spacing_m`` apart. Priority goes to longer records, then lower ids.
    ``represented_by`` is the highest-priority kept site within the spacing (itself, if kept).
    """
    record_years = F.greatest(F.col("last_year") - F.col("first_year") + 1, F.lit(0))
    sites = materialize(
        station_sites(stations)
        .join(station_year_span(inventory), "station_id", "left")
        .select("station_id", *LOCATION_KEY, record_years.alias("record_years"))
    )
    selected_per_pass = [sites.limit(0)]
    pending = sites
    with ScratchSpace() as scratch:
        while n_pending := pending.count():
            side_m = _tile_side(n_pending, spacing_m, sites_per_tile)
            selected_per_pass.append(
                materialize(
                    _thin_within_tiles(pending, spacing_m, side_m, sites_per_tile)
                )
            )
            covered = join_within_radius(selected_per_pass[-1], pending, spacing_m)
            resolved_ids = covered.select(F.col("station_id_b").alias("station_id"))
            pending = scratch.replace(
                pending, pending.join(resolved_ids, "station_id", "anti")
            )

    representative_id = F.min(
        F.struct(-F.col("record_years_a"), "station_id_a")
    ).station_id_a
    return (
        join_within_radius(union_extracts(*selected_per_pass), sites, spacing_m)
        .withColumnsRenamed(
            {"station_id_b": "station_id", "record_years_b": "record_years"}
        )
        .groupBy("station_id", "record_years")
        .agg(
            (representative_id == F.col("station_id")).alias("kept"),
            representative_id.alias("represented_by"),
        )
    )


def _tile_side(n_sites: int, spacing_m: float, sites_per_tile: int) -> float:
    """Return the side length at which uniformly distributed sites fill a quarter of a tile's limit.

    Tiles grow as the number of pending sites falls.
    """
    surface_area = 4 * math.pi * EARTH_RADIUS_M**2
    return max(
        math.sqrt(surface_area * sites_per_tile / 4 / n_sites),
        _MIN_TILE_SIDE_IN_SPACINGS * spacing_m,
    )


def _thin_within_tiles(
    sites: DataFrame, spacing_m: float, side_m: float, sites_per_tile: int
) -> DataFrame:
    priority_window = Window.partitionBy("cube").orderBy(
        F.desc("record_years"), "station_id"
    )
    # The shortest chord whose great-circle distance, rounded to millimetres, exceeds the spacing.
    min_chord_m = chord_length_m((round(spacing_m * 1000) + 0.5) / 1000)
    return (
        explode_nearby_cubes(with_cartesian(sites), spacing_m + TOLERANCE_M, side_m)
        .withColumn("on_rim", F.col("cube") != cube_key(side_m))
        .withColumn("turn", F.row_number().over(priority_window))
        .where(F.col("turn") <= sites_per_tile)
        .groupBy("cube")
        .applyInPandas(lambda tile: thin_tile_sites(tile, min_chord_m), sites.schema)
    )
