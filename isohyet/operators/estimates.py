"""Sketch- and sample-based estimates that trade a known error for a much smaller shuffle."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.readings import (
    country_code,
    element_in,
    has_station_and_date,
    is_finite,
    is_unflagged,
    obs_year,
)
from isohyet.schema import CORE_ELEMENTS, WET_DAY_PRCP
from isohyet.workspace import materialize

# 2**15 registers: at most 17 KB per sketch, with a standard error of 0.6%.
SKETCH_PRECISION = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

RAINFALL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def reporting_station_sketches(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the reporting stations per core element and year."""
    return (
        observations.filter(element_in(CORE_ELEMENTS) & has_station_and_date())
        .groupBy("element", obs_year())
        .agg(
            F.hll_sketch_agg(F.xxhash64("station_id"), SKETCH_PRECISION).alias("sketch")
        )
    )


def estimate_reporting_stations(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct stations per element, by year and over ``all`` years.

    Sketches for the same year from multiple batches can be merged without double counting.
    """
    scopes = F.array(F.col("obs_year").cast("string"), F.lit("all"))
    return (
        sketches.withColumn("scope", F.explode(scopes))
        .groupBy("element", "scope")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_stations"))
    )


def approx_rainfall_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each country's unflagged wet-day values."""
    quantiles = F.percentile_approx(
        "value", list(RAINFALL_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _filter_valid_rainfall(observations)
        .filter(F.col("value") >= WET_DAY_PRCP)
        .groupBy("country_code")
        .agg(
            F.count("*").alias("n_values"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RAINFALL_QUANTILES)
            ),
        )
    )


def sampled_rainfall_estimate(
    observations: DataFrame, sample_size: int = 5000, seed: int = 0
) -> DataFrame:
    """Estimate each country's mean precipitation from a simple random sample.

    The sample is the ``sample_size`` rows with the smallest random keys. Rows whose key is too
    large to qualify are filtered out during the scan (Meng, "Scalable Simple Random Sampling",
    2013), so only slightly more than ``sample_size`` rows are sorted per country. The probability
    that the oversampling margin leaves too few candidates is below 1e-20.
    """
    rainfall_df = _filter_valid_rainfall(observations)
    counts_df = materialize(
        rainfall_df.groupBy("country_code").agg(F.count("*").alias("n_values"))
    )
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100
    sample_window = Window.partitionBy("country_code").orderBy("draw")
    return (
        rainfall_df.withColumn("draw", F.rand(seed))
        .join(counts_df, "country_code")
        .filter(F.col("draw") * F.col("n_values") <= oversample_size)
        .withColumn("position", F.row_number().over(sample_window))
        .filter(F.col("position") <= sample_size)
        .groupBy("country_code", "n_values")
        .agg(F.count("*").alias("n_sampled"), F.avg("value").alias("mean_value"))
    )


def _filter_valid_rainfall(observations: DataFrame) -> DataFrame:
    is_valid = (
        element_in(["PRCP"])
        & F.col("station_id").isNotNull()
        & is_unflagged()
        & is_finite()
    )
    return observations.filter(is_valid).select(country_code(), "value")
