"""Derived columns and filter predicates for observations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def country_code() -> Column:
    """Extract the country code from the first two characters of ``station_id``."""
    return F.substring("station_id", 1, 2).alias("country_code")


def obs_year() -> Column:
    """Extract the year from ``obs_date``."""
    return F.year("obs_date").alias("obs_year")


def obs_month() -> Column:
    """Extract the month (1 to 12) from ``obs_date``."""
    return F.month("obs_date").alias("obs_month")


def element_in(elements: Sequence[str]) -> Column:
    """Check whether ``element`` exactly matches one of the codes; null if ``element`` is null."""
    return F.col("element").isin(*elements)


def is_finite(column: str = "value") -> Column:
    """Check whether a number is neither infinite nor NaN. Supports Parquet predicate pushdown."""
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def is_unflagged() -> Column:
    """Check whether the reading has no quality flag from the data provider."""
    return F.col("quality_flag").isNull()


def has_station_and_date() -> Column:
    """Check whether ``station_id`` and ``obs_date`` are both non-null."""
    return F.col("station_id").isNotNull() & F.col("obs_date").isNotNull()


def is_measurement_of(elements: Sequence[str]) -> Column:
    """Check whether the row has a station, a date and a finite value for one of the elements."""
    return element_in(elements) & has_station_and_date() & is_finite()


def signed_severity(value: Column) -> Column:
    """Negate TMIN values so that larger is always more extreme; leave other values unchanged."""
    return F.when(F.col("element") == "TMIN", -value).otherwise(value)
