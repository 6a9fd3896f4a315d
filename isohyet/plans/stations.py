"""Station reports: location, network membership and element coverage."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import inventory, networks, places, stations
from isohyet.plans import STUDY_COUNTRY, STUDY_YEAR, TERRITORY_OWNER
from isohyet.sources.tables import Tables

WATCHED_STATIONS = ("NZA00000000", "UST00000001", "ZZT99999999")


def station_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the station table with place names, active years and element counts."""
    tables = Tables(spark, tables_dir)
    return stations.enrich_stations(
        tables.stations(), tables.countries(), tables.states(), tables.inventory()
    )


def stations_with_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join stations to their element profiles and observations."""
    tables = Tables(spark, tables_dir)
    return stations.stations_with_observations(
        tables.stations(), tables.inventory(), tables.daily()
    )


def station_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return summary counts of stations."""
    tables = Tables(spark, tables_dir)
    return stations.station_census(tables.stations(), tables.inventory(), STUDY_YEAR)


def stations_by_hemisphere(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stations in each of the four hemispheres."""
    return stations.stations_by_hemisphere(Tables(spark, tables_dir).stations())


def station_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the watched stations and the study country's stations."""
    stations_df = Tables(spark, tables_dir).stations()
    return stations.station_lookup(stations_df, WATCHED_STATIONS, STUDY_COUNTRY)


def stations_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full rows for the watched stations."""
    return stations.stations_by_id(
        Tables(spark, tables_dir).stations(), WATCHED_STATIONS
    )


def stations_without_wmo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full rows for stations without a WMO ID."""
    return networks.stations_without_wmo(Tables(spark, tables_dir).stations())


def stations_in_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full rows for GSN stations."""
    return networks.stations_in_network(Tables(spark, tables_dir).stations(), "GSN")


def stations_in_all_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full rows for stations in both GSN and HCN."""
    return networks.stations_in_all_networks(
        Tables(spark, tables_dir).stations(), ["GSN", "HCN"]
    )


def stations_outside_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full rows for stations in neither HCN nor CRN."""
    return networks.stations_outside_networks(
        Tables(spark, tables_dir).stations(), ["HCN", "CRN"]
    )


def stations_without_network_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return full rows for stations with a blank HCN/CRN flag."""
    return networks.stations_without_network_flag(Tables(spark, tables_dir).stations())


def network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stations in each observing network, in two networks and in no network."""
    return networks.network_summary(Tables(spark, tables_dir).stations())


def network_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List stations in each network, in two networks, in no network and without a WMO ID."""
    return networks.network_members(Tables(spark, tables_dir).stations())


def countries_with_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every country with its station count."""
    tables = Tables(spark, tables_dir)
    return places.countries_with_station_counts(tables.countries(), tables.stations())


def states_with_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every state with its station count."""
    tables = Tables(spark, tables_dir)
    return places.states_with_station_counts(tables.states(), tables.stations())


def territory_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The territories of the United States with their numbers of stations."""
    return places.filter_territories_by_owner(
        countries_with_station_counts(spark, tables_dir), TERRITORY_OWNER
    )


def stations_per_place_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stations by country name and by state name, including unknown places."""
    tables = Tables(spark, tables_dir)
    return places.stations_per_place_name(
        tables.stations(), tables.countries(), tables.states()
    )


def station_element_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count inventory rows with a non-null element per station."""
    return inventory.station_element_count(Tables(spark, tables_dir).inventory())


def station_core_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct core inventory rows per station, omitting stations with none."""
    return inventory.station_core_count(Tables(spark, tables_dir).inventory())


def station_other_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct non-core inventory rows per station, omitting stations with none."""
    return inventory.station_other_count(Tables(spark, tables_dir).inventory())


def station_element_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the core and non-core elements in each station's inventory."""
    return inventory.station_element_counts(Tables(spark, tables_dir).inventory())


def stations_with_all_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return stations with five core inventory rows, along with their distinct element counts."""
    return inventory.stations_with_all_core(Tables(spark, tables_dir).inventory())


def inventory_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return inventory rows that start in, end in or span the study year."""
    return inventory.inventory_activity(
        Tables(spark, tables_dir).inventory(), STUDY_YEAR
    )


def active_stations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count active stations for each inventory year to show network growth."""
    return inventory.active_stations_per_year(Tables(spark, tables_dir).inventory())
