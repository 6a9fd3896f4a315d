"""Schemas, file layouts and constants for a daily weather-station archive.

Values stay in the archive's raw units throughout the library: tenths of a degree Celsius for
temperatures, tenths of a millimetre for precipitation and millimetres for snow.
"""

from typing import Literal, NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The core elements: precipitation, snowfall, snow depth, maximum and minimum temperature.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")
CLIMATE_ELEMENTS = ("TMAX", "TMIN", "PRCP")

# Sentinel values that data providers use for missing data.
MISSING_VALUE_SENTINEL = -9999.0
UNKNOWN_ELEVATION = -999.9

# A wet day has at least 1 mm of precipitation; a frost day has a minimum temperature below zero.
WET_DAY_PRCP = 10.0
FREEZING_POINT = 0.0

OBSERVATION_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("obs_date", DateType()),
        StructField("element", StringType()),
        StructField("value", DoubleType()),
        StructField("measurement_flag", StringType()),
        StructField("quality_flag", StringType()),
        StructField("source_flag", StringType()),
        StructField("obs_time", StringType()),
    ]
)
OBSERVATION_COLUMNS = tuple(OBSERVATION_SCHEMA.names)

# Merge key for corrections and withdrawals. It is not guaranteed to be unique in the archive.
READING_KEY = ("station_id", "obs_date", "element")

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("withdrawn", BooleanType()),
        *OBSERVATION_SCHEMA.fields,
    ]
)


class FixedWidthField(NamedTuple):
    """A field in a fixed-width line; ``start`` is a 1-based character position."""

    name: str
    start: int
    length: int
    kind: Literal["text", "decimal", "integer"] = "text"


# Field layouts of the four fixed-width files.
STATION_LAYOUT = (
    FixedWidthField("station_id", 1, 11),
    FixedWidthField("latitude", 13, 8, "decimal"),
    FixedWidthField("longitude", 22, 9, "decimal"),
    FixedWidthField("elevation", 32, 6, "decimal"),
    FixedWidthField("state_code", 39, 2),
    FixedWidthField("station_name", 42, 30),
    FixedWidthField("gsn_flag", 73, 3),
    FixedWidthField("hcn_crn_flag", 77, 3),
    FixedWidthField("wmo_id", 81, 5),
)
INVENTORY_LAYOUT = (
    FixedWidthField("station_id", 1, 11),
    FixedWidthField("latitude", 13, 8, "decimal"),
    FixedWidthField("longitude", 22, 9, "decimal"),
    FixedWidthField("element", 32, 4),
    FixedWidthField("first_year", 37, 4, "integer"),
    FixedWidthField("last_year", 42, 4, "integer"),
)
COUNTRY_LAYOUT = (
    FixedWidthField("country_code", 1, 2),
    FixedWidthField("country_name", 4, 47),
)
STATE_LAYOUT = (
    FixedWidthField("state_code", 1, 2),
    FixedWidthField("state_name", 4, 47),
)
