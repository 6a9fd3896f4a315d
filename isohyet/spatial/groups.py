"""Group nearby stations by computing connected components on the sphere.

Space is divided into grid cells small enough that all sites in a cell are connected, and each cell
becomes one node. This bounds the number of nodes per area regardless of station density. Components
are merged within tiles, then within tiles sixteen times as wide, and so on. The number of passes
depends on the link distance (three for a kilometre), not on the diameter of the components.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.sphere import chord_length_m, to_millimetres
from isohyet.joins import lookup_join
from isohyet.kernels import merge_linked
from isohyet.session import get_shuffle_partitions
from isohyet.spatial.cubes import AXES, TOLERANCE_M, cube_indices, with_cartesian
from isohyet.spatial.distances import suffix_non_key_columns
from isohyet.spatial.nearest import nearest_targets
from isohyet.spatial.radius import join_within_radius
from isohyet.spatial.sites import LOCATION_KEY, normalized_station_sites
from isohyet.workspace import materialize

# Cells with more locations than this are dense. Two dense cells skip the all-pairs comparison.
DENSE_CELL_THRESHOLD = 16

# The first tiles are 2**9 cells wide, and each pass adds four bits.
INITIAL_TILE_BITS = 9
_TILE_BITS_STEP = 4

# Most tiles contain only a few edges, so they are passed to pandas in batches of whole tiles.
_EDGES_PER_BATCH = 200_000


def station_site_groups(
    stations: DataFrame,
    link_m: float = 1000.0,
    crowded_spots: int = DENSE_CELL_THRESHOLD,
    first_tile_bits: int = INITIAL_TILE_BITS,
) -> DataFrame:
    """Return each site with its component's ``group_id`` (lowest station id) and ``group_size``."""
    if link_m <= 0:
        raise ValueError("link_m must be positive")
    cell = F.array(*cube_indices(chord_length_m(link_m) / math.sqrt(3)))
    sites = materialize(
        with_cartesian(normalized_station_sites(stations))
        .withColumn("cell", cell)
        .drop(*AXES)
    )
    locations = materialize(_assign_locations_to_cells(sites, crowded_spots))

    representatives = locations.where(~F.col("crowded") | F.col("leads"))
    cells = locations.where("leads").select(
        "cell", "node", "n_sites", F.col("node").alias("group_id")
    )
    cells = _merge_connected_components(
        cells, join_within_radius(locations, representatives, link_m), first_tile_bits
    )

    dense_locations = locations.where("crowded")
    if not dense_locations.isEmpty():
        cells = materialize(cells)
        cells = _merge_connected_components(
            cells,
            _find_dense_cell_edges(dense_locations, cells, link_m),
            first_tile_bits,
        )

    group_sizes = cells.groupBy("group_id").agg(F.sum("n_sites").alias("group_size"))
    members = sites.join(lookup_join(cells, group_sizes, "group_id"), "cell")
    return members.select("station_id", "group_id", "group_size")


def _assign_locations_to_cells(sites: DataFrame, crowded_spots: int) -> DataFrame:
    """Return the distinct locations with their cell's ``node`` (its lowest station id).

    ``leads`` flags the location of that station, which is the cell's representative.
    """
    locations = sites.groupBy("cell", *LOCATION_KEY).agg(
        F.min("station_id").alias("station_id"), F.count("*").alias("n_here")
    )
    cells = locations.groupBy("cell").agg(
        F.min("station_id").alias("node"),
        F.sum("n_here").alias("n_sites"),
        (F.count("*") > crowded_spots).alias("crowded"),
    )
    is_representative = F.col("station_id") == F.col("node")
    return lookup_join(locations, cells, "cell").withColumn("leads", is_representative)


def _find_dense_cell_edges(
    dense_locations: DataFrame, cells: DataFrame, link_m: float
) -> DataFrame:
    """Find edges between groups connected only by non-representative locations in dense cells.

    Another group is a candidate for a location if one of its representatives is within twice
    ``link_m``. The edge exists if that group's nearest location is within ``link_m``.
    """
    locations = materialize(
        dense_locations.join(cells.select("cell", "group_id"), "cell")
    )
    queries = materialize(
        join_within_radius(
            locations, locations.where("leads"), 2 * (link_m + TOLERANCE_M)
        )
        .where(F.col("group_id_a") < F.col("group_id_b"))
        .select("latitude_a", "longitude_a", "group_id_a", "group_id_b")
        .toDF(*LOCATION_KEY, "node_a", "group_id")
        .distinct()
    )
    node_cells = cells.select("node", "cell")
    return (
        nearest_targets(queries, locations, 1, ["group_id"])
        .where(
            to_millimetres(F.col("distance_m")) <= to_millimetres(F.lit(float(link_m)))
        )
        .join(queries, ["group_id", *LOCATION_KEY])
        .select("node_a", F.col("group_id").alias("node_b"))
        .distinct()
        .join(suffix_non_key_columns(node_cells, "a"), "node_a")
        .join(suffix_non_key_columns(node_cells, "b"), "node_b")
    )


def _merge_connected_components(
    cells: DataFrame, edges: DataFrame, first_tile_bits: int
) -> DataFrame:
    """Assign connected cells the same ``group_id`` by merging within progressively wider tiles.

    Tiles are nested, so nodes merged in one tile also share every wider tile, and a wider tile
    only processes the distinct edges that cross between its child tiles.
    """
    same_tile = F.col("tile_a") == F.col("tile_b")
    edges = edges.withColumnsRenamed({"cell_a": "tile_a", "cell_b": "tile_b"})
    edges = _coarsen_tiles(edges, first_tile_bits)
    n_batches = (
        get_shuffle_partitions(edges.sparkSession) + edges.count() // _EDGES_PER_BATCH
    )
    while True:
        roots = materialize(
            edges.where(same_tile)
            .select(
                "node_a", "node_b", F.pmod(F.hash("tile_a"), n_batches).alias("batch")
            )
            .groupBy("batch")
            .applyInPandas(merge_linked, "node string, root string")
        )
        cells = _relabel(cells, "group_id", roots)
        cross_tile_edges = edges.where(~same_tile)
        if cross_tile_edges.isEmpty():
            return cells
        relabelled = _relabel(
            _relabel(cross_tile_edges, "node_a", roots), "node_b", roots
        )
        edges = _coarsen_tiles(relabelled, _TILE_BITS_STEP)


def _coarsen_tiles(edges: DataFrame, bits: int) -> DataFrame:
    def parent_tile(tile_col: str) -> Column:
        return F.array(
            *(F.shiftright(F.col(tile_col)[axis], bits) for axis in range(3))
        ).alias(tile_col)

    unmerged_edges = edges.where(F.col("node_a") != F.col("node_b"))
    return materialize(
        unmerged_edges.select(
            "node_a", "node_b", parent_tile("tile_a"), parent_tile("tile_b")
        ).distinct()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
