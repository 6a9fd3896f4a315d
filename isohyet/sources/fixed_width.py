"""Readers for the fixed-width station, inventory, country and state files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.text import plain_decimal, plain_integer
from isohyet.operators.rows import normalize_blanks
from isohyet.schema import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    STATE_LAYOUT,
    STATION_LAYOUT,
    FixedWidthField,
)

_NUMERIC_PARSERS = {"decimal": plain_decimal, "integer": plain_integer}


def parse_fixed_width(lines: DataFrame, layout: Sequence[FixedWidthField]) -> DataFrame:
    """Parse the ``line`` column into typed fields, with one row per line, including blank lines.

    Fields that are blank, malformed or past the end of the line are null.
    """
    fields_df = lines.select(
        *(F.substring("line", f.start, f.length).alias(f.name) for f in layout)
    )
    numeric_columns = {
        f.name: _NUMERIC_PARSERS[f.kind](F.col(f.name))
        for f in layout
        if f.kind != "text"
    }
    return normalize_blanks(fields_df, fields_df.columns).withColumns(numeric_columns)


def read_fixed_width(
    spark: SparkSession, path: str, layout: Sequence[FixedWidthField]
) -> DataFrame:
    """Read a fixed-width text file, or a directory of them, using the given layout."""
    return parse_fixed_width(
        spark.read.text(path).select(F.col("value").alias("line")), layout
    )


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read stations with their coordinates, name, state and networks."""
    return read_fixed_width(spark, path, STATION_LAYOUT)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read the range of years in which each station measured each element."""
    return read_fixed_width(spark, path, INVENTORY_LAYOUT)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    """Read country codes and names."""
    return read_fixed_width(spark, path, COUNTRY_LAYOUT)


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read state codes and names."""
    return read_fixed_width(spark, path, STATE_LAYOUT)
