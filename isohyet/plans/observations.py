"""Reports that count, extract and average raw observations."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.operators import observations, rainfall, rows
from isohyet.plans import STUDY_COUNTRY
from isohyet.schema import CORE_ELEMENTS
from isohyet.sizing import materialize_if_large
from isohyet.sources.tables import Tables


def mean_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean precipitation by country and year over distinct observations."""
    return observations.mean_by_country_year(Tables(spark, tables_dir).daily(), "PRCP")


def core_element_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct observations per core element."""
    return observations.observations_per_element(Tables(spark, tables_dir).daily())


def temperature_years_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the study country's distinct temperature observations per year, with totals."""
    temperatures = observations.temperature_extract(
        Tables(spark, tables_dir).daily(), STUDY_COUNTRY
    )
    return observations.yearly_coverage(temperatures)


def archive_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate observations and count the occurrences of each."""
    daily = Tables(spark, tables_dir).daily()
    return materialize_if_large(rows.count_copies(daily), daily)


def other_element_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return distinct observations of non-core elements."""
    return rows.exclude_elements(Tables(spark, tables_dir).daily(), CORE_ELEMENTS)


def wettest_countries_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten countries by mean precipitation for each year."""
    tables = Tables(spark, tables_dir)
    return rainfall.wettest_countries_per_year(
        tables.daily(), tables.countries(), top=10
    )


def rainfall_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up yearly mean precipitation and reporting stations by state, country and globally."""
    tables = Tables(spark, tables_dir)
    return rainfall.rainfall_rollup(tables.daily(), tables.stations())
