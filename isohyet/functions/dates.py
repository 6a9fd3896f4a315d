"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def year_month(date: Column | str) -> Column:
    """Return the year and month as a yyyyMM integer, such as 201802."""
    return F.year(date) * 100 + F.month(date)


def utc_month(timestamp: Column | str) -> Column:
    """Return the :func:`year_month` of a timestamp in UTC."""
    return year_month(utc_date(timestamp))


def days_in_year(year: Column | str) -> Column:
    """Return the number of days in the year: 365, or 366 in a leap year."""
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Return the number of days in the month."""
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
