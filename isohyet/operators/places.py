"""Station lookups and counts by country and state.

Lookup tables may contain duplicate codes, and two codes may share a name. Counts are therefore
aggregated by code before the join, which also avoids skew when one country has most of the
stations. The joins have no broadcast hints: Spark broadcasts a lookup table based on its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.operators.rows import union_extracts, with_country_code

# A territory's name ends with its owner in square brackets; some lists use a closing brace instead.
CLOSING_BRACKETS = ("]", "}")


def stations_with_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Deduplicate stations and add ``country_code`` and ``country_name`` (null if unmatched)."""
    keyed_df = with_country_code(stations.distinct())
    joined_df = keyed_df.join(countries.distinct(), "country_code", "left")
    return joined_df.select(*keyed_df.columns, "country_name")


def stations_with_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name`` (null if unmatched) to each station, keeping duplicates on both sides."""
    return stations.join(states, "state_code", "left").select(
        *stations.columns, "state_name"
    )


def countries_with_station_counts(
    countries: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add ``n_stations`` to each country row: its distinct station count, or zero if none."""
    joined_df = countries.join(_count_by_country(stations), "country_code", "left")
    return joined_df.fillna({"n_stations": 0})


def states_with_station_counts(states: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``n_stations`` to each state row: its count of non-null station ids, or zero if none."""
    return states.join(_count_by_state(stations), "state_code", "left").fillna(
        {"n_stations": 0}
    )


def stations_per_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Count distinct stations by ``country_name``, grouping unmatched codes under null."""
    joined_df = _count_by_country(stations).join(
        countries.distinct(), "country_code", "left"
    )
    return joined_df.groupBy("country_name").agg(
        F.sum("n_stations").alias("n_stations")
    )


def stations_per_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Count station rows by ``state_name``, grouping missing or unmatched codes under null."""
    joined_df = _count_by_state(stations).join(states, "state_code", "left")
    return joined_df.groupBy("state_name").agg(F.sum("n_stations").alias("n_stations"))


def stations_per_place_name(
    stations: DataFrame, countries: DataFrame, states: DataFrame
) -> DataFrame:
    """Union the station counts by country name and by state name, distinguished by ``kind``."""
    return _union_countries_and_states(
        stations_per_country(stations, countries), stations_per_state(stations, states)
    )


def place_names(countries: DataFrame, states: DataFrame) -> DataFrame:
    """Union the country and state lookup tables as ``kind``, ``code`` and ``place_name``."""
    return _union_countries_and_states(countries, states)


def filter_territories_by_owner(countries: DataFrame, owner: str) -> DataFrame:
    """Return the country rows whose name ends with ``owner`` in brackets."""
    owner_suffixes = [f"[{owner}{bracket}" for bracket in CLOSING_BRACKETS]
    name_suffix = F.right(F.rtrim("country_name"), F.lit(len(owner_suffixes[0])))
    return countries.filter(name_suffix.isin(owner_suffixes))


def _count_by_country(stations: DataFrame) -> DataFrame:
    keyed_df = with_country_code(stations.distinct())
    return keyed_df.groupBy("country_code").agg(
        F.count("station_id").alias("n_stations")
    )


def _count_by_state(stations: DataFrame) -> DataFrame:
    return stations.groupBy("state_code").agg(F.count("station_id").alias("n_stations"))


def _union_countries_and_states(
    country_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    return union_extracts(
        *(
            df.select(F.lit(kind).alias("kind"), "*").withColumnsRenamed(
                {f"{kind}_code": "code", f"{kind}_name": "place_name"}
            )
            for kind, df in (("country", country_df), ("state", state_df))
        )
    )
