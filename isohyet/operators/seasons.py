"""Seasonal statistics, with season boundaries determined by each station's hemisphere.

A station is southern if any of its rows has a negative latitude. All others, including stations
missing from the station table, are northern. Daily values are pre-aggregated by half year before
the join with the station table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import obs_year
from isohyet.operators.day_values import daily_series
from isohyet.operators.stations import stations_in_hemisphere
from isohyet.schema import FREEZING_POINT


def snow_seasons(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the first and last snow dates, snow day count and max depth per station and season.

    A northern season runs from July to June and a southern one from January to December.
    ``season_year`` is the year in which the season starts.
    """
    half_year_df = _aggregate_by_half_year(
        daily_series(observations.filter(F.col("value") > 0), "SNWD"),
        stations,
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.max("value").alias("max_depth"),
    )
    return half_year_df.groupBy(
        "station_id", _season_year(starts_in_july=~F.col("southern"))
    ).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_days").alias("n_snow_days"),
        F.max("max_depth").alias("max_depth"),
    )


def frost_free_seasons(
    observations: DataFrame, stations: DataFrame, min_days: int = 300
) -> DataFrame:
    """Return the last spring frost, first autumn frost and days between, per station and season.

    A northern season runs from January to December and a southern one from July to June; spring
    is its first half. Seasons with fewer than ``min_days`` daily TMIN values are dropped. If a half
    has no frost, its frost date and ``frost_free_days`` are null.
    """
    frost_date = F.when(F.col("value") < FREEZING_POINT, F.col("obs_date"))
    half_year_df = _aggregate_by_half_year(
        daily_series(observations, "TMIN"),
        stations,
        F.min(frost_date).alias("first_frost"),
        F.max(frost_date).alias("last_frost"),
    )
    is_spring = F.col("before_july") != F.col("southern")
    return (
        half_year_df.groupBy(
            "station_id", _season_year(starts_in_july=F.col("southern"))
        )
        .agg(
            F.sum("n_days").alias("n_days"),
            F.max(F.when(is_spring, F.col("last_frost"))).alias("spring_frost"),
            F.min(F.when(~is_spring, F.col("first_frost"))).alias("autumn_frost"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("frost_free_days", F.datediff("autumn_frost", "spring_frost") - 1)
    )


def _aggregate_by_half_year(
    df: DataFrame, stations: DataFrame, *agg_exprs: Column
) -> DataFrame:
    southern_stations_df = (
        stations_in_hemisphere(stations, "south").select("station_id").distinct()
    )
    return (
        df.groupBy(
            "station_id", obs_year(), (F.month("obs_date") < 7).alias("before_july")
        )
        .agg(F.count("*").alias("n_days"), *agg_exprs)
        .join(
            southern_stations_df.withColumn("southern", F.lit(True)),
            "station_id",
            "left",
        )
        .fillna({"southern": False})
    )


def _season_year(starts_in_july: Column) -> Column:
    started_previous_year = starts_in_july & F.col("before_july")
    return (F.col("obs_year") - started_previous_year.cast("int")).alias("season_year")
