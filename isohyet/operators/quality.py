"""Data quality checks for observations: conflicts, duplicates, quality flags and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import days_in_year
from isohyet.functions.readings import (
    has_station_and_date,
    is_finite,
    is_measurement_of,
    obs_year,
)
from isohyet.operators.networks import in_any_network
from isohyet.operators.rows import count_copies
from isohyet.schema import (
    CORE_ELEMENTS,
    MISSING_VALUE_SENTINEL,
    READING_KEY,
    TEMPERATURE_ELEMENTS,
)
from isohyet.sizing import materialize_if_large
from isohyet.workspace import materialize

# A bitmap with one bit per day of the year fits in six 64-bit words.
_WORD_BITS = 64
_WORDS_PER_YEAR = 6


def conflicting_observations(observations: DataFrame) -> DataFrame:
    """Find the reading keys that have more than one distinct finite value.

    Comparing the minimum and maximum identifies conflicting keys cheaply. The expensive distinct
    counts are then computed only for those keys.
    """
    df = observations.filter(
        has_station_and_date() & F.col("element").isNotNull() & is_finite()
    )
    conflicting_keys_df = materialize(
        df.groupBy(*READING_KEY)
        .agg((F.min("value") < F.max("value")).alias("disputed"))
        .filter("disputed")
        .select(*READING_KEY)
    )
    return (
        df.join(conflicting_keys_df, list(READING_KEY), "left_semi")
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.count_distinct("source_flag").alias("n_sources"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def observation_flag_profile(observations: DataFrame) -> DataFrame:
    """Count rows, duplicates, missing values and quality flags by source, element and year."""
    value = F.col("value")
    n_copies = F.col("n_copies")
    is_missing = value.isNull() | F.isnan(value) | (value == MISSING_VALUE_SENTINEL)
    is_flagged = F.col("quality_flag").isNotNull()
    profile_df = (
        count_copies(observations)
        .groupBy("source_flag", "element", obs_year())
        .agg(
            F.sum(n_copies).alias("n_rows"),
            F.sum(n_copies - 1).alias("n_repeats"),
            F.sum(F.when(is_missing, n_copies).otherwise(0)).alias("n_missing"),
            F.sum(F.when(is_flagged, n_copies).otherwise(0)).alias("n_flagged"),
        )
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_rows"))
    )
    return materialize_if_large(profile_df, observations)


def station_year_completeness(
    observations: DataFrame, elements: Sequence[str] = CORE_ELEMENTS
) -> DataFrame:
    """Compute the fraction of days reported and the longest gap per station, element and year.

    Each year is aggregated into a bitmap with one bit per day, which deduplicates rows before the
    only shuffle. The longest gap is the longest run of zeros between two set bits.
    """
    day = F.dayofyear("obs_date")
    day_mask = F.call_function("shiftleft", F.lit(1).cast("long"), day % _WORD_BITS)
    bitmap_words = [
        F.bit_or(F.when(F.col("word") == word_index, F.col("bit")).otherwise(0))
        for word_index in reversed(range(_WORDS_PER_YEAR))
    ]
    bitmap = F.concat(*(F.lpad(F.bin(word), _WORD_BITS, "0") for word in bitmap_words))
    n_days = F.length(F.replace(F.col("calendar"), F.lit("0"))).cast("long")
    gaps = F.regexp_extract_all(F.btrim("calendar", F.lit("0")), F.lit("0+"), 0)
    return (
        observations.filter(is_measurement_of(elements))
        .withColumns({"word": F.floor(day / _WORD_BITS), "bit": day_mask})
        .groupBy("station_id", "element", obs_year())
        .agg(bitmap.alias("calendar"))
        .select(
            "station_id",
            "element",
            "obs_year",
            n_days.alias("n_days"),
            (n_days / days_in_year("obs_year")).alias("completeness"),
            F.zeroifnull(F.length(F.array_max(gaps))).alias("longest_gap"),
        )
    )


def temperature_pairing_gaps(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each station's days with both TMAX and TMIN, with only one, and with TMIN > TMAX."""
    tmax, tmin = F.col("tmax"), F.col("tmin")
    network_stations_df = (
        stations.filter(in_any_network()).select("station_id").distinct()
    )
    return (
        observations.filter(is_measurement_of(TEMPERATURE_ELEMENTS))
        .groupBy("station_id", "obs_date")
        .agg(
            F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
            F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
        )
        .groupBy("station_id")
        .agg(
            F.count_if(tmax.isNotNull() & tmin.isNotNull()).alias("n_both"),
            F.count_if(tmax.isNull()).alias("n_tmin_only"),
            F.count_if(tmin.isNull()).alias("n_tmax_only"),
            F.count_if(tmin > tmax).alias("n_inverted"),
        )
        .join(
            network_stations_df.withColumn("in_network", F.lit(True)),
            "station_id",
            "left",
        )
        .fillna({"in_network": False})
    )
