"""Outlier-robust statistics using iterative sigma clipping.

Each iteration removes values too far from the mean of the remaining values, until none are removed.
Values are first aggregated into a histogram per group. Histograms that fit in a single row are
clipped to convergence with no further shuffle; larger ones need a Spark job per iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import is_measurement_of, obs_month
from isohyet.kernels import clip_histograms
from isohyet.operators.rows import union_extracts
from isohyet.schema import TEMPERATURE_ELEMENTS
from isohyet.workspace import materialize

MAX_BINS_IN_ROW = 20_000

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1e-6


def clipped_climatology(
    observations: DataFrame, sigmas: float = 3.0, min_values: int = 30
) -> DataFrame:
    """Return the sigma-clipped temperature mean and standard deviation per station and calendar month.

    Flagged readings are included, so the result does not depend on the providers' quality checks.
    """
    temperatures = (
        observations.where(is_measurement_of(TEMPERATURE_ELEMENTS))
        .distinct()
        .select("station_id", "element", obs_month(), "value")
    )
    return sigma_clip(
        temperatures, ["station_id", "element", "obs_month"], sigmas, min_values
    )


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    sigmas: float,
    min_values: int,
    max_bins_in_row: int = MAX_BINS_IN_ROW,
) -> DataFrame:
    """Sigma-clip ``value`` and return ``n_kept``, ``n_removed``, ``mean_value`` and ``spread``.

    Statistics are computed per non-null key. Groups with fewer than ``min_values`` values are omitted.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove every value"
        )
    keys = list(keys)
    bins = materialize(df.groupBy(*keys, "value").agg(F.count("*").alias("n")))
    large_groups = materialize(
        bins.groupBy(*keys)
        .agg(F.count("*").alias("n_bins"), F.sum("n").alias("n_values"))
        .where(F.col("n_bins") > max_bins_in_row)
        .drop("n_bins")
    )
    results = [
        _clip_with_arrays(
            bins.join(large_groups, keys, "left_anti"), keys, sigmas, min_values
        )
    ]
    results += _clip_distributed(
        bins, large_groups.where(F.col("n_values") >= min_values), keys, sigmas
    )
    return union_extracts(*results).select(
        *keys,
        "n_kept",
        (F.col("n_values") - F.col("n_kept")).alias("n_removed"),
        "mean_value",
        "spread",
    )


def _clip_with_arrays(
    bins: DataFrame, keys: list[str], sigmas: float, min_values: int
) -> DataFrame:
    clip_udf = F.pandas_udf(
        lambda values, counts: clip_histograms(values, counts, sigmas, _TOLERANCE),
        "n_kept long, mean_value double, spread double",
    )
    return (
        bins.groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.collect_list(F.struct("value", "n")).alias("bins"),
        )
        .where(F.col("n_values") >= min_values)
        .withColumn("clipped", clip_udf("bins.value", "bins.n"))
        .select(*keys, "n_values", "clipped.*")
    )


def _clip_distributed(
    bins: DataFrame, groups: DataFrame, keys: list[str], sigmas: float
) -> list[DataFrame]:
    """Tighten each group's bounds until its minimum and maximum are within the clipping threshold."""
    value, n, mean, stddev = map(F.col, ("value", "n", "mean_value", "spread"))
    results = []
    groups = groups.withColumns(
        {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    )
    while not groups.isEmpty():
        group_means = materialize(
            bins.join(groups, keys)
            .where(value.between(F.col("low"), F.col("high")))
            .groupBy(*keys, "n_values")
            .agg(
                F.sum(n).alias("n_kept"),
                (F.sum(n * value) / F.sum(n)).alias("mean_value"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        variance = F.sum(n * F.pow(value - mean, 2)) / F.greatest(
            F.sum(n) - 1, F.lit(1)
        )
        group_stats = materialize(
            bins.join(group_means, keys)
            .where(value.between(F.col("low"), F.col("high")))
            .groupBy(*group_means.columns)
            .agg(F.sqrt(variance).alias("spread"))
        )
        lower_bound = F.greatest("low", mean - sigmas * stddev - _TOLERANCE)
        upper_bound = F.least("high", mean + sigmas * stddev + _TOLERANCE)
        has_outliers = (
            (lower_bound > F.col("low")) | (upper_bound < F.col("high"))
        ) & ~F.isnan(lower_bound)
        results.append(group_stats.where(~has_outliers).drop("low", "high"))
        groups = group_stats.where(has_outliers).select(
            *keys, "n_values", lower_bound.alias("low"), upper_bound.alias("high")
        )
    return results
