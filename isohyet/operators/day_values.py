"""Reduce observations to one valid value per station, day and element for all climate statistics.

The archive may contain a reading many times, from multiple sources or as intraday updates. The
*daily value* is the maximum finite, unflagged value, or the minimum for TMIN. Rows are partially
aggregated before the shuffle, and the result has at most one row per station and calendar day
regardless of input volume. This bounds the size of per-station window partitions in other modules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import (
    is_measurement_of,
    is_unflagged,
    obs_month,
    obs_year,
)
from isohyet.schema import CORE_ELEMENTS

# Minimum number of days with data for a monthly statistic to be considered reliable.
MIN_DAYS_PER_MONTH = 20


def pivot_daily_values(
    observations: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Pivot daily values to one row per station and date, with a lowercase column per element."""
    valid_df = observations.filter(is_measurement_of(elements) & is_unflagged())
    return valid_df.groupBy("station_id", "obs_date").agg(
        *map(_daily_value_agg, elements)
    )


def daily_series(observations: DataFrame, element: str) -> DataFrame:
    """Return one element's daily values as ``station_id``, ``obs_date`` and ``value``."""
    return pivot_daily_values(observations, [element]).withColumnRenamed(
        element.lower(), "value"
    )


def monthly_means(
    observations: DataFrame, elements: Sequence[str], min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Average the daily values per station, year, month and element as ``mean_value``.

    Groups with fewer than ``min_days`` daily values are dropped.
    """
    element_aggs = (
        F.struct(
            F.lit(element).alias("element"),
            F.count(element.lower()).alias("n_days"),
            F.avg(element.lower()).alias("mean_value"),
        )
        for element in elements
    )
    return (
        pivot_daily_values(observations, elements)
        .groupBy("station_id", obs_year(), obs_month())
        .agg(F.array(*element_aggs).alias("elements"))
        .select("station_id", "obs_year", "obs_month", F.inline("elements"))
        .filter(F.col("n_days") >= max(min_days, 1))
    )


def _daily_value_agg(element: str) -> Column:
    agg_func = F.min if element == "TMIN" else F.max
    return agg_func(F.when(F.col("element") == element, F.col("value"))).alias(
        element.lower()
    )
