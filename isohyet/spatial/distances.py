"""Point-to-point distances and full distance matrices.

A distance matrix has one row per pair, so its cost is inherently quadratic; a tiled join
distributes the work across the cluster. To find only nearby pairs, use ``radius``, ``nearest`` or
``closest``, which avoid generating all pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.sphere import Formula, great_circle_distance_m
from isohyet.joins import tiled_half_join, tiled_join
from isohyet.operators.rows import with_country_code
from isohyet.operators.stations import station_attribute
from isohyet.spatial.sites import LOCATION_KEY, normalized_station_sites, station_sites
from isohyet.workspace import materialize

PAIR_ID_RENAMES = {"station_id_a": "station_a", "station_id_b": "station_b"}

_SCOPE_KEY = ["scope"]


def with_distance(
    df: DataFrame,
    *,
    lat1: str,
    lon1: str,
    lat2: str,
    lon2: str,
    formula: Formula = "standard",
    name: str = "distance_m",
) -> DataFrame:
    """Add the great-circle distance in metres between two positions in each row."""
    return df.withColumn(
        name, great_circle_distance_m(*map(F.col, (lat1, lon1, lat2, lon2)), formula)
    )


def with_pair_distance(
    pairs: DataFrame, formula: Formula = "standard", name: str = "distance_m"
) -> DataFrame:
    """Add the distance between points ``a`` and ``b`` of each pair."""
    return with_distance(
        pairs,
        lat1="latitude_a",
        lon1="longitude_a",
        lat2="latitude_b",
        lon2="longitude_b",
        formula=formula,
        name=name,
    )


def suffix_non_key_columns(
    df: DataFrame, suffix: str, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Suffix every column name except the join keys, to distinguish the two sides of a join."""
    return df.toDF(
        *(name if name in join_keys else f"{name}_{suffix}" for name in df.columns)
    )


def with_scope(sites: DataFrame, stations: DataFrame, within: str | None) -> DataFrame:
    """Add ``scope``, the join key that two sites must share to be paired.

    ``within`` is ``country_code``, another station column, or None for a single global scope.
    """
    if within is None:
        # Use an empty prefix of the ID, because a literal join key would be optimised away.
        return sites.withColumn("scope", F.substring("station_id", 1, 0))
    if within == "country_code":
        scoped_sites = with_country_code(sites)
    else:
        scoped_sites = sites.join(station_attribute(stations, within), "station_id")
    return scoped_sites.withColumnRenamed(within, "scope")


def pairwise_distances(
    stations: DataFrame,
    within: str | None = "country_code",
    ordered: bool = False,
    formula: Formula = "standard",
) -> DataFrame:
    """Return all pairs of sites in each ``within`` group, with their coordinates and distance.

    By default each pair appears once, with the lower ID first. With ``ordered``, the result
    includes both directions and self-pairs.
    """
    sites = materialize(with_scope(station_sites(stations), stations, within))
    pairs = _ordered_pairs(sites) if ordered else _unordered_pairs(sites, "station_id")
    pairs = with_pair_distance(pairs, formula).withColumnsRenamed(PAIR_ID_RENAMES)
    return pairs.withColumnRenamed("scope", within) if within else pairs.drop("scope")


def distance_matrix(stations: DataFrame) -> DataFrame:
    """Compute the full station distance matrix with both formulas, for auditing older results."""
    pairs = pairwise_distances(stations, within=None, ordered=True)
    distances = with_pair_distance(pairs, "one_cosine", "one_cosine_m")
    return distances.select("station_a", "station_b", "distance_m", "one_cosine_m")


def distinct_distances(pairs: DataFrame, weight_column: str | None = None) -> DataFrame:
    """Return ``n_pairs`` for each distinct positive distance, after rounding to whole metres.

    Each row counts as one pair, unless ``weight_column`` gives the number of pairs it represents.
    """
    return (
        pairs.withColumn("distance_m", F.floor(F.col("distance_m") + 0.5))
        .groupBy("distance_m")
        .agg((F.sum(weight_column) if weight_column else F.count("*")).alias("n_pairs"))
        .filter(F.col("distance_m") > 0)
    )


def distinct_station_distances(stations: DataFrame) -> DataFrame:
    """Apply :func:`distinct_distances` to all station pairs, computing each location pair once."""
    locations = materialize(
        with_scope(normalized_station_sites(stations), stations, None)
        .groupBy("scope", *LOCATION_KEY)
        .agg(F.count("*").alias("n_sites"), F.min("station_id").alias("least_id"))
    )
    pairs = with_pair_distance(_unordered_pairs(locations, "least_id"))
    weighted_pairs = pairs.withColumn(
        "n_pairs", F.col("n_sites_a") * F.col("n_sites_b")
    )
    return distinct_distances(weighted_pairs, "n_pairs")


def _ordered_pairs(points: DataFrame) -> DataFrame:
    return tiled_join(
        suffix_non_key_columns(points, "a", _SCOPE_KEY),
        suffix_non_key_columns(points, "b", _SCOPE_KEY),
        _SCOPE_KEY,
    )


def _unordered_pairs(points: DataFrame, id_column: str) -> DataFrame:
    """Return each pair in a scope once, with the lower unique ``id_column`` value on side ``a``."""
    in_order = F.col(f"{id_column}_a") < F.col(f"{id_column}_b")
    reordered_columns = {
        f"{name}_{side}": F.when(in_order, F.col(f"{name}_{side}")).otherwise(
            F.col(f"{name}_{other_side}")
        )
        for name in points.drop(*_SCOPE_KEY).columns
        for side, other_side in ("ab", "ba")
    }
    pairs = tiled_half_join(
        suffix_non_key_columns(points, "a", _SCOPE_KEY),
        suffix_non_key_columns(points, "b", _SCOPE_KEY),
        _SCOPE_KEY,
    )
    return (
        pairs.filter(in_order | ~F.col("mirrored"))
        .drop("mirrored")
        .withColumns(reordered_columns)
    )
