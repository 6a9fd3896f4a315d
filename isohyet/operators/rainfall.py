"""Precipitation by region and year, from distinct finite observations, including flagged rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.readings import is_measurement_of, obs_year
from isohyet.operators.observations import summarize_country_years
from isohyet.operators.rows import with_country_code
from isohyet.operators.stations import station_attribute


def wettest_countries_per_year(
    observations: DataFrame, countries: DataFrame, top: int = 10
) -> DataFrame:
    """Return each year's ``top`` countries by mean precipitation.

    Countries missing from the lookup table are included. Means are compared at six decimal places,
    with ties broken by ascending country code.
    """
    rank_window = Window.partitionBy("obs_year").orderBy(
        F.round("mean_value", 6).desc(), "country_code"
    )
    names_df = countries.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )
    return (
        summarize_country_years(_distinct_rainfall(observations))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .join(names_df, "country_code", "left")
        .select(
            "obs_year",
            "place",
            "country_code",
            "country_name",
            "n_values",
            "mean_value",
        )
    )


def rainfall_rollup(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up yearly mean precipitation and reporting station counts by state, country and world.

    Observations are pre-aggregated to one row per station and year before the station join and
    the grouping sets expansion, so counting stations does not require a distinct count.
    """
    station_years_df = (
        _distinct_rainfall(observations)
        .groupBy("station_id", obs_year())
        .agg(F.count("*").alias("n_values"), F.sum("value").alias("total"))
        .join(station_attribute(stations, "state_code"), "station_id", "left")
        .transform(with_country_code)
    )
    group_keys = ["obs_year", "country_code", "state_code"]
    level = (
        F.when(F.grouping("country_code") == 1, "world")
        .when(F.grouping("state_code") == 1, "country")
        .otherwise("state")
    )
    return (
        station_years_df.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            level.alias("level"),
            F.count("*").alias("n_stations"),
            (F.sum("total") / F.sum("n_values")).alias("mean_value"),
            F.sum("n_values").alias("n_values"),
        )
        .select("level", *group_keys, "n_stations", "n_values", "mean_value")
    )


def _distinct_rainfall(observations: DataFrame) -> DataFrame:
    return observations.filter(is_measurement_of(["PRCP"])).distinct()
