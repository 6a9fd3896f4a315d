"""Approximate reports based on sketches, samples and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs.summaries import store_reporting_sketches
from isohyet.models import clusters, flags, geography, homogenization, kriging, rain
from isohyet.operators import estimates
from isohyet.sources.tables import Tables
from isohyet.workspace import make_scratch_path

# Train/test split: models train on earlier years and predict from this year onward.
FIRST_TEST_YEAR = 2016


def approx_reporting_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of stations reporting each core element, per year and overall."""
    observations = Tables(spark, tables_dir).daily()
    sketches = store_reporting_sketches(
        observations, make_scratch_path(spark, "sketches")
    )
    return estimates.estimate_reporting_stations(sketches.read())


def approx_rainfall_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of wet-day precipitation per country."""
    return estimates.approx_rainfall_quantiles(Tables(spark, tables_dir).daily())


def sampled_rainfall_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each country's mean precipitation from a random sample of 5,000 values."""
    return estimates.sampled_rainfall_estimate(
        Tables(spark, tables_dir).daily(), sample_size=5000
    )


def temperature_geography_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return observed monthly TMAX with predictions from location, elevation and season."""
    tables = Tables(spark, tables_dir)
    return geography.temperature_geography_model(
        tables.daily(), tables.stations(), FIRST_TEST_YEAR
    )


def rain_tomorrow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each day's wet/dry label with the rain probability predicted from preceding days."""
    return rain.predict_next_day_rain(
        Tables(spark, tables_dir).daily(), FIRST_TEST_YEAR
    )


def quality_flag_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score temperature readings by their similarity to previously flagged readings."""
    return flags.quality_flag_model(Tables(spark, tables_dir).daily(), FIRST_TEST_YEAR)


def climate_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster (station, calendar month) pairs into six climate types."""
    return clusters.climate_types(Tables(spark, tables_dir).daily(), n_types=6)


def homogenized_temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjust monthly temperatures for step changes not seen at neighbouring stations."""
    tables = Tables(spark, tables_dir)
    return homogenization.homogenize_temperatures(tables.daily(), tables.stations())


def kriged_rainfall_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate monthly precipitation and its standard error on a 2.5-degree grid by kriging."""
    tables = Tables(spark, tables_dir)
    return kriging.kriged_rainfall_grid(
        tables.daily(), tables.stations(), step_degrees=2.5
    )
