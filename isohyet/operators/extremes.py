"""Weather extremes: record values, dry spells, heat waves and heavy rainfall.

Every window runs over a single station's daily values, so a partition has at most one row per day.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.readings import (
    country_code,
    is_measurement_of,
    is_unflagged,
    obs_month,
    obs_year,
    signed_severity,
)
from isohyet.operators.day_values import daily_series
from isohyet.operators.stations import station_attribute
from isohyet.schema import CORE_ELEMENTS, WET_DAY_PRCP
from isohyet.sizing import materialize_if_large
from isohyet.workspace import materialize

EULER_GAMMA = 0.5772156649


def country_record_extremes(
    observations: DataFrame,
    stations: DataFrame,
    elements: Sequence[str] = CORE_ELEMENTS,
) -> DataFrame:
    """Return the most extreme unflagged value per country and element, with its station and date.

    Ties are broken by earliest date, then lowest station id. One scan computes the extremes and a
    second selects the matching rows, so only those few rows are sorted.
    """
    join_keys = ["country_code", "element", "severity"]
    valid_df = observations.filter(
        is_measurement_of(elements) & is_unflagged()
    ).withColumns(
        {"country_code": country_code(), "severity": signed_severity(F.col("value"))}
    )
    max_df = valid_df.groupBy("country_code", "element").agg(
        F.max("severity").alias("severity")
    )
    extremes_df = (
        valid_df.join(materialize(max_df), join_keys, "semi")
        .groupBy("country_code", "element")
        .agg(F.min(F.struct("obs_date", "station_id", "value")).alias("record"))
        .select(
            "country_code",
            "element",
            F.col("record.value").alias("record_value"),
            "record.station_id",
            "record.obs_date",
        )
    )
    joined_df = extremes_df.join(
        station_attribute(stations, "station_name"), "station_id", "left"
    )
    return joined_df.select(*extremes_df.columns, "station_name")


def record_breaking_days(observations: DataFrame, min_history: int = 30) -> DataFrame:
    """Return the days on which a station set a new TMAX record for that calendar month.

    Requires at least ``min_history`` earlier days in that calendar month. Ties do not count.
    """
    history_window = (
        Window.partitionBy("station_id", "obs_month")
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.struct(-F.col("value"), "obs_date", "value")
    return (
        daily_series(observations, "TMAX")
        .select("*", obs_month())
        .withColumn("previous", F.min(sort_key).over(history_window))
        .withColumn("n_history", F.count("*").over(history_window))
        .filter(
            (F.col("n_history") >= min_history)
            & (F.col("value") > F.col("previous.value"))
        )
        .select(
            "station_id",
            "obs_date",
            F.col("value").alias("record_value"),
            F.col("previous.value").alias("previous_value"),
            F.col("previous.obs_date").alias("previous_date"),
        )
    )


def dry_spells(
    observations: DataFrame, wet_threshold: float = WET_DAY_PRCP
) -> DataFrame:
    """Return each station's dry spell count and longest spell, breaking ties by earliest start.

    A spell ends at a wet day or a day with no value.
    """
    dry_days_df = daily_series(observations, "PRCP").filter(
        F.col("value") < wet_threshold
    )
    sort_key = F.struct(-F.col("n_days"), "start_date", "end_date", "n_days")
    return (
        _aggregate_consecutive_days(dry_days_df)
        .groupBy("station_id")
        .agg(F.count("*").alias("n_spells"), F.min(sort_key).alias("spell"))
        .select(
            "station_id",
            "n_spells",
            "spell.start_date",
            "spell.end_date",
            "spell.n_days",
        )
    )


def heat_waves(
    observations: DataFrame,
    percentile: int = 90,
    min_length: int = 3,
    min_days: int = 100,
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive days above the station's TMAX percentile.

    The threshold is an observed value (nearest-rank method). Stations with fewer than ``min_days``
    daily values are excluded.
    """
    station_window = Window.partitionBy("station_id")
    at_threshold = F.col("position") == F.ceil(F.col("n_record") * percentile / 100)
    hot_days_df = (
        daily_series(observations, "TMAX")
        .withColumn("position", F.row_number().over(station_window.orderBy("value")))
        .withColumn("n_record", F.count("*").over(station_window))
        .filter(F.col("n_record") >= min_days)
        .withColumn(
            "threshold",
            F.max(F.when(at_threshold, F.col("value"))).over(station_window),
        )
        .filter(F.col("value") > F.col("threshold"))
    )
    runs_df = _aggregate_consecutive_days(
        hot_days_df,
        F.max("value").alias("peak_value"),
        F.max("threshold").alias("threshold"),
    )
    return runs_df.filter(F.col("n_days") >= min_length)


def wettest_periods(observations: DataFrame, length: int = 5) -> DataFrame:
    """Return the maximum rolling ``length``-day precipitation total per station and year.

    A period must have a value for every day and is assigned to the year in which it ends. Totals
    are compared at six decimal places, with ties broken by earliest date.
    """
    date_window = Window.partitionBy("station_id").orderBy("obs_date")
    days_spanned = (
        F.datediff("obs_date", F.lag("obs_date", length - 1).over(date_window)) + 1
    )
    sort_key = F.struct(-F.round("total_prcp", 6), "obs_date", "total_prcp")
    wettest_df = (
        daily_series(observations, "PRCP")
        .withColumn(
            "total_prcp", F.sum("value").over(date_window.rowsBetween(1 - length, 0))
        )
        .withColumn("days_spanned", days_spanned)
        .filter(F.col("days_spanned") == length)
        .groupBy("station_id", obs_year())
        .agg(F.min(sort_key).alias("period"))
        .select(
            "station_id",
            "obs_year",
            "period.total_prcp",
            F.col("period.obs_date").alias("end_date"),
        )
    )
    return materialize_if_large(wettest_df, observations)


def rainfall_return_levels(
    observations: DataFrame,
    periods: Sequence[int] = (10, 50),
    min_days: int = 300,
    min_years: int = 5,
) -> DataFrame:
    """Estimate ``level_<T>``, the daily rainfall with a T-year return period, for each station.

    Fits a Gumbel distribution to the annual maxima by the method of moments, using only years with
    at least ``min_days`` daily values.
    """

    def estimate_return_level(period: int) -> Column:
        factor = (
            -math.sqrt(6)
            / math.pi
            * (EULER_GAMMA + math.log(-math.log(1 - 1 / period)))
        )
        return (F.avg("maximum") + factor * F.stddev_samp("maximum")).alias(
            f"level_{period}"
        )

    return (
        daily_series(observations, "PRCP")
        .groupBy("station_id", obs_year())
        .agg(F.count("*").alias("n_days"), F.max("value").alias("maximum"))
        .filter(F.col("n_days") >= min_days)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_years"),
            F.avg("maximum").alias("mean_maximum"),
            *map(estimate_return_level, periods),
        )
        .filter(F.col("n_years") >= min_years)
    )


def _aggregate_consecutive_days(daily_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per station and run of consecutive dates.

    Uses the gaps-and-islands technique: date minus row number is constant within a run.
    """
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        daily_df.withColumn("run", F.unix_date("obs_date") - row_number)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_days"),
            *agg_exprs,
        )
        .drop("run")
    )
