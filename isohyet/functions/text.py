"""Strict parsers for archive text fields. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts also accept 1e3, NaN, 12d and 2017-1-5, which are malformed in this format.
PLAIN_DECIMAL = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *"
PLAIN_INTEGER = r"[0-9]+"
COMPACT_DATE = r"(?!0000)[0-9]{8}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def blank_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double."""
    return F.when(matches(text, PLAIN_DECIMAL), text.try_cast("double"))


def plain_integer(text: Column) -> Column:
    """Parse a digits-only string as an int."""
    return F.when(matches(text, PLAIN_INTEGER), text.try_cast("int"))


def compact_date(text: Column) -> Column:
    """Parse a valid yyyyMMdd date, regardless of the session time zone and parser policy."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(matches(text, COMPACT_DATE), iso_date.try_cast("date"))
