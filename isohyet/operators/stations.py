"""Filter, count and enrich stations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import country_code, element_in
from isohyet.joins import banded_join, lookup_join
from isohyet.operators.inventory import (
    is_active_in_year,
    station_coverage,
    station_element_profile,
)
from isohyet.operators.places import stations_with_country, stations_with_state
from isohyet.operators.rows import label_matches, with_country_code
from isohyet.schema import CORE_ELEMENTS
from isohyet.sizing import fits_broadcast, is_large
from isohyet.workspace import materialize

# Maps each hemisphere to its coordinate column and the sign of that coordinate.
HEMISPHERES = {
    "north": ("latitude", 1),
    "south": ("latitude", -1),
    "east": ("longitude", 1),
    "west": ("longitude", -1),
}


def in_hemisphere(side: str) -> Column:
    """Return a predicate for the given hemisphere. A zero coordinate matches neither side."""
    if side not in HEMISPHERES:
        raise ValueError(f"side must be one of {list(HEMISPHERES)}, not {side!r}")
    coordinate_col, sign = HEMISPHERES[side]
    return F.signum(coordinate_col) == sign


def stations_in_hemisphere(stations: DataFrame, side: str = "west") -> DataFrame:
    """Filter stations to the northern, southern, eastern or western hemisphere."""
    return stations.filter(in_hemisphere(side))


def stations_by_id(stations: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return all rows for the given station IDs. Unknown IDs are ignored."""
    return stations.filter(F.col("station_id").isin(*ids))


def stations_in_country(stations: DataFrame, code: str) -> DataFrame:
    """Filter stations by country code."""
    return stations.filter(country_code() == code)


def station_lookup(stations: DataFrame, ids: Sequence[str], country: str) -> DataFrame:
    """Look up stations by ``ids`` and by ``country`` in one scan, labelled in ``request``."""
    predicates = {
        "ids": F.col("station_id").isin(*ids),
        "country": country_code() == country,
    }
    return label_matches(stations, "request", predicates)


def station_count(stations: DataFrame) -> DataFrame:
    """Return a single row with the station row count as ``n_stations``."""
    return stations.agg(F.count("*").alias("n_stations"))


def stations_by_hemisphere(stations: DataFrame) -> DataFrame:
    """Count stations per hemisphere (``side``), returning four rows including zero counts."""
    counts = stations.agg(
        *(F.count_if(in_hemisphere(side)).alias(side) for side in HEMISPHERES)
    )
    return counts.unpivot([], list(HEMISPHERES), "side", "n_stations")


def station_census(stations: DataFrame, inventory: DataFrame, year: int) -> DataFrame:
    """Return a single row of summary counts, scanning each table once.

    Counts all station rows, those without a WMO ID, those west of the prime meridian, stations
    whose inventory starts or ends in ``year``, and stations with five core inventory rows.
    """
    station_flags = stations.select(
        F.lit(True).alias("n_stations"),
        F.col("wmo_id").isNull().alias("n_without_wmo"),
        in_hemisphere("west").alias("n_west"),
    )
    inventory_flags = (
        inventory.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.bool_or(is_active_in_year(year)).alias(f"n_active_{year}"),
            (F.count_if(element_in(CORE_ELEMENTS)) == len(CORE_ELEMENTS)).alias(
                "n_all_core"
            ),
        )
        .drop("station_id")
    )
    flags = station_flags.unionByName(inventory_flags, allowMissingColumns=True)
    return flags.agg(*(F.count_if(name).alias(name) for name in flags.columns))


def station_attribute(stations: DataFrame, column: str) -> DataFrame:
    """Return the minimum of ``column`` per station ID, so joins to the result do not fan out."""
    non_null = stations.filter(
        F.col("station_id").isNotNull() & F.col(column).isNotNull()
    )
    return non_null.groupBy("station_id").agg(F.min(column).alias(column))


def stations_with_inventory(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left join stations to their element profiles, which are null if there is no inventory."""
    return lookup_join(stations, station_element_profile(inventory), "station_id")


def enrich_stations(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Deduplicate stations and add country and state names, active years and element counts."""
    with_places = stations_with_state(
        stations_with_country(stations, countries), states.distinct()
    )
    return lookup_join(with_places, station_coverage(inventory), "station_id")


def stations_with_observations(
    stations: DataFrame, inventory: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join each station row to its element profile and its observations.

    A station without observations keeps one row; observations of unlisted stations are dropped.
    A left join could neither broadcast the stations nor split a skewed station key. An inner join
    can do both, so stations without observations are added separately with an anti join.

    Observations go on the left because a sort-merge join buffers all right-side rows for a key
    in memory.
    """
    profiles = materialize(
        stations_with_inventory(with_country_code(stations), inventory)
    )
    observation_counts = observations.groupBy("station_id").count()
    if is_large(observations.count()) and not fits_broadcast(profiles):
        observation_counts = materialize(observation_counts)
        matched = banded_join(observations, profiles, "station_id", observation_counts)
    else:
        matched = observations.join(profiles, "station_id")
    unmatched = lookup_join(profiles, observation_counts, "station_id", "left_anti")
    columns = [*profiles.columns, *observations.drop("station_id").columns]
    return matched.select(*columns).unionByName(unmatched, allowMissingColumns=True)
