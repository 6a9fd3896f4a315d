"""Reports on spatial relationships between stations."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators.stations import stations_in_country
from isohyet.plans import STUDY_COUNTRY
from isohyet.sources.tables import Tables
from isohyet.spatial import (
    closest,
    distances,
    groups,
    nearest,
    neighbours,
    radius,
    splicing,
    thinning,
)


def country_distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the study country's distance matrix with the standard and single-cosine formulas."""
    stations = stations_in_country(Tables(spark, tables_dir).stations(), STUDY_COUNTRY)
    return distances.distance_matrix(stations)


def distinct_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct pairwise distances between the study country's stations."""
    stations = stations_in_country(Tables(spark, tables_dir).stations(), STUDY_COUNTRY)
    return distances.distinct_station_distances(stations)


def closest_pair_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the closest station pair in each country, excluding co-located pairs."""
    return closest.closest_station_pair(
        Tables(spark, tables_dir).stations(), "country_code"
    )


def closest_pairs_worldwide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 100 closest station pairs worldwide, excluding co-located pairs."""
    return closest.closest_pairs_worldwide(
        Tables(spark, tables_dir).stations(), top=100
    )


def nearest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours."""
    return nearest.nearest_stations(Tables(spark, tables_dir).stations(), k=5)


def nearest_reference_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each station to the nearest GSN station other than itself."""
    matches = nearest.nearest_network_member(
        Tables(spark, tables_dir).stations(), "GSN"
    )
    return matches.withColumnRenamed("neighbour_id", "reference_id")


def station_pairs_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all station pairs at most 10 km apart."""
    return radius.station_pairs_within_radius(
        Tables(spark, tables_dir).stations(), 10_000.0
    )


def station_site_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group station IDs into likely sites: connected components with edges of at most 1 km."""
    return groups.station_site_groups(
        Tables(spark, tables_dir).stations(), link_m=1000.0
    )


def merged_site_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the records of each site's stations into one daily series per core element."""
    tables = Tables(spark, tables_dir)
    return splicing.merged_site_records(
        tables.daily(), tables.stations(), link_m=1000.0
    )


def station_thinning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thin the network to stations more than 10 km apart, preferring longer records."""
    tables = Tables(spark, tables_dir)
    return thinning.thin_stations(
        tables.stations(), tables.inventory(), spacing_m=10_000.0
    )


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find unflagged TMAX readings that are inconsistent with nearby stations on the same day."""
    tables = Tables(spark, tables_dir)
    return neighbours.neighbour_temperature_check(tables.daily(), tables.stations())


def neighbour_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the correlation of TMAX between nearby stations."""
    tables = Tables(spark, tables_dir)
    return neighbours.neighbour_correlation(tables.daily(), tables.stations())


def temperature_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute TMAX values for short gaps from nearby stations."""
    tables = Tables(spark, tables_dir)
    return neighbours.temperature_gap_fill(tables.daily(), tables.stations())
