"""Counts, extracts and means over raw observations, including quality-flagged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import obs_year
from isohyet.operators.rows import select_elements, with_country_code, with_year
from isohyet.schema import CORE_ELEMENTS, TEMPERATURE_ELEMENTS


def observations_in_country(observations: DataFrame, country_code: str) -> DataFrame:
    """Filter observations by station id prefix. The predicate is pushed down to the scan."""
    return observations.filter(F.col("station_id").startswith(country_code))


def temperature_extract(observations: DataFrame, country: str) -> DataFrame:
    """Return one country's deduplicated TMAX and TMIN observations, keeping all columns."""
    return select_elements(
        observations_in_country(observations, country), TEMPERATURE_ELEMENTS
    )


def observation_count(observations: DataFrame) -> DataFrame:
    """Return one row with ``n_observations``, the total row count including duplicates."""
    return observations.agg(F.count("*").alias("n_observations"))


def observations_per_element(
    observations: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Count distinct observations for each of the given elements present in the data."""
    deduplicated_df = select_elements(observations, elements)
    return deduplicated_df.groupBy("element").agg(F.count("*").alias("n_observations"))


def observations_per_year(observations: DataFrame) -> DataFrame:
    """Count rows per year. Rows with a null date are grouped under a null year."""
    return observations.groupBy(obs_year()).agg(F.count("*").alias("n_observations"))


def years_covered(observations: DataFrame) -> DataFrame:
    """Return one row with ``n_years``, the number of distinct years with data."""
    return observations.agg(F.count_distinct(obs_year()).alias("n_years"))


def yearly_coverage(observations: DataFrame) -> DataFrame:
    """Return each year's row count, plus the number of years with data and the total row count."""
    totals_df = observations_per_year(observations).agg(
        F.collect_list(F.struct("obs_year", "n_observations")).alias("years"),
        F.count("obs_year").alias("n_years"),
        F.sum("n_observations").alias("n_total"),
    )
    return totals_df.select(F.inline("years"), "n_years", "n_total")


def summary_by_country_year(
    observations: DataFrame, element: str = "PRCP"
) -> DataFrame:
    """Compute an element's ``n_values`` and ``mean_value`` by country and year.

    Rows are first deduplicated on all columns, so equal values on different days remain separate
    observations. Also supports streaming DataFrames.
    """
    return summarize_country_years(select_elements(observations, [element]))


def mean_by_country_year(observations: DataFrame, element: str = "PRCP") -> DataFrame:
    """Average an element by country and year, over distinct observations rather than stations."""
    return summary_by_country_year(observations, element).drop("n_values")


def summarize_country_years(observations: DataFrame) -> DataFrame:
    """Count and average the non-null values by country and year, keeping groups with null keys."""
    keyed_df = observations.transform(with_country_code).transform(with_year)
    return keyed_df.groupBy("country_code", "obs_year").agg(
        F.count("value").alias("n_values"), F.avg("value").alias("mean_value")
    )
