"""Referential integrity and consistency checks across tables, since foreign keys are not enforced."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import has_station_and_date
from isohyet.functions.sphere import has_valid_position
from isohyet.joins import lookup_join
from isohyet.operators.rows import label_matches, with_country_code
from isohyet.spatial.distances import with_distance
from isohyet.spatial.sites import station_sites


def station_metadata_audit(
    stations: DataFrame, inventory: DataFrame, countries: DataFrame, states: DataFrame
) -> DataFrame:
    """Return one row per station ID and ``problem``, omitting stations that pass every check.

    The problems are ``repeated_id``, ``bad_position``, ``unknown_country``, ``unknown_state``,
    ``no_inventory``, ``not_listed`` (in the inventory only) and ``bad_years``.
    """
    station_flags = (
        with_country_code(stations)
        .transform(_flag_known_codes, countries, "country_code")
        .transform(_flag_known_codes, states, "state_code")
        .select(
            "station_id",
            F.lit(True).alias("listed"),
            _is_false_or_null(has_valid_position()).alias("bad_position"),
            F.col("country_code_known").isNull().alias("unknown_country"),
            (
                F.col("state_code").isNotNull() & F.col("state_code_known").isNull()
            ).alias("unknown_state"),
        )
    )
    inventory_flags = inventory.select(
        "station_id",
        F.lit(True).alias("inventoried"),
        _is_false_or_null(F.col("first_year") <= F.col("last_year")).alias("bad_years"),
    )
    problems: Mapping[str, Column] = {
        "repeated_id": F.count("listed") > 1,
        "bad_position": F.bool_or("bad_position"),
        "unknown_country": F.bool_or("unknown_country"),
        "unknown_state": F.bool_or("unknown_state"),
        "no_inventory": F.count("inventoried") == 0,
        "not_listed": F.count("listed") == 0,
        "bad_years": F.bool_or("bad_years"),
    }
    return (
        station_flags.unionByName(inventory_flags, allowMissingColumns=True)
        .filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(*(condition.alias(problem) for problem, condition in problems.items()))
        .transform(
            label_matches, "problem", {problem: F.col(problem) for problem in problems}
        )
        .select("station_id", "problem")
    )


def orphan_observations(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize observations per ID missing from the station table, which an inner join would drop."""
    return (
        observations.groupBy("station_id")
        .agg(
            F.count("*").alias("n_observations"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
        .join(stations.select("station_id").distinct(), "station_id", "left_anti")
    )


def inventory_reconciliation(
    observations: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compare the inventory's year range with the observed range for each station and element.

    ``status`` is ``unlisted`` without an inventory row, ``unobserved`` without observations,
    ``covered`` if the inventory range contains the observed range, and ``outside`` otherwise.
    """
    join_keys = ["station_id", "element"]
    inventory_ranges = (
        inventory.filter(F.col("station_id").isNotNull() & F.col("element").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.min("first_year").alias("listed_first"),
            F.max("last_year").alias("listed_last"),
        )
        .withColumn("listed", F.lit(True))
    )
    observed_ranges = (
        observations.filter(has_station_and_date() & F.col("element").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.year(F.min("obs_date")).alias("observed_first"),
            F.year(F.max("obs_date")).alias("observed_last"),
        )
    )
    starts_in_range = F.col("listed_first") <= F.col("observed_first")
    ends_in_range = F.col("observed_last") <= F.col("listed_last")
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("observed_first").isNull(), "unobserved")
        .when(starts_in_range & ends_in_range, "covered")
        .otherwise("outside")
    )
    return (
        inventory_ranges.join(observed_ranges, join_keys, "full")
        .withColumn("status", status)
        .drop("listed")
    )


def inventory_position_offsets(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each site's count of distinct valid inventory positions and their maximum offset."""
    inventory_positions = inventory.select(
        "station_id",
        F.when(has_valid_position(), F.col("latitude")).alias("claimed_latitude"),
        F.when(has_valid_position(), F.col("longitude")).alias("claimed_longitude"),
    ).distinct()
    offsets = with_distance(
        lookup_join(
            inventory_positions, station_sites(stations), "station_id", "inner"
        ),
        lat1="latitude",
        lon1="longitude",
        lat2="claimed_latitude",
        lon2="claimed_longitude",
    )
    return offsets.groupBy("station_id").agg(
        F.count("distance_m").alias("n_positions"),
        F.max("distance_m").alias("max_offset_m"),
    )


def _flag_known_codes(rows: DataFrame, lookup: DataFrame, code: str) -> DataFrame:
    known_codes = (
        lookup.select(code).distinct().withColumn(f"{code}_known", F.lit(True))
    )
    return rows.join(known_codes, code, "left")


def _is_false_or_null(condition: Column) -> Column:
    """Return true if the condition is false, or null because of a missing value."""
    return ~condition.eqNullSafe(True)
