"""Climate reports: means, normals, trends, records and spells."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import climate, clipping, country_signal, extremes, seasons
from isohyet.sources.tables import Tables


def monthly_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly mean temperatures and total precipitation per station."""
    return climate.monthly_station_summary(Tables(spark, tables_dir).daily())


def monthly_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute temperature and precipitation normals per station and calendar month."""
    return climate.monthly_normals(Tables(spark, tables_dir).daily())


def country_monthly_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly maximum and minimum temperature series per country."""
    return climate.country_monthly_temperatures(Tables(spark, tables_dir).daily())


def gridded_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly TMAX anomalies on a five-degree grid."""
    tables = Tables(spark, tables_dir)
    return climate.gridded_temperature_anomalies(
        tables.daily(), tables.stations(), cell_degrees=5
    )


def global_temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute area-weighted monthly TMAX anomalies per hemisphere and globally."""
    tables = Tables(spark, tables_dir)
    return climate.global_temperature_anomalies(
        tables.daily(), tables.stations(), cell_degrees=5
    )


def station_temperature_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each station's temperature trend as a change per decade."""
    return climate.station_temperature_trends(Tables(spark, tables_dir).daily())


def annual_climate_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute frost, summer and wet day counts and heating degree days per station and year."""
    return climate.annual_climate_indices(Tables(spark, tables_dir).daily())


def snow_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize snow cover per station and winter."""
    tables = Tables(spark, tables_dir)
    return seasons.snow_seasons(tables.daily(), tables.stations())


def frost_free_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each station's growing seasons, from the last spring frost to the first autumn frost."""
    tables = Tables(spark, tables_dir)
    return seasons.frost_free_seasons(tables.daily(), tables.stations())


def drought_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each station's three-month precipitation against the same months of all years."""
    return climate.drought_percentiles(Tables(spark, tables_dir).daily(), n_months=3)


def clipped_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly temperature statistics per station after three-sigma clipping."""
    return clipping.clipped_climatology(Tables(spark, tables_dir).daily(), sigmas=3.0)


def country_temperature_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each country's annual TMAX signal using ten iterations."""
    return country_signal.country_temperature_fit(
        Tables(spark, tables_dir).daily(), sweeps=10
    )


def country_record_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each country's records for high and low temperature, precipitation and snow."""
    tables = Tables(spark, tables_dir)
    return extremes.country_record_extremes(tables.daily(), tables.stations())


def record_breaking_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days on which a station broke its record high temperature for the calendar month."""
    return extremes.record_breaking_days(Tables(spark, tables_dir).daily())


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's longest unbroken run of dry days."""
    return extremes.dry_spells(Tables(spark, tables_dir).daily())


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days above the station's 90th percentile of TMAX."""
    return extremes.heat_waves(
        Tables(spark, tables_dir).daily(), percentile=90, min_length=3
    )


def wettest_five_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the maximum five-day precipitation total per station and year."""
    return extremes.wettest_periods(Tables(spark, tables_dir).daily(), length=5)


def rainfall_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate 10- and 50-year daily rainfall return levels for stations with long records."""
    return extremes.rainfall_return_levels(
        Tables(spark, tables_dir).daily(), periods=(10, 50)
    )
