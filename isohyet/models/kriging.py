"""Estimate monthly precipitation and its uncertainty on a regular grid using ordinary kriging.

Gauges are first averaged into *blocks*, cubes an eighth of a grid step wide. For each grid node,
distant blocks are merged into cubes that grow with distance. This includes every gauge in range
while bounding the size of the node's linear system, regardless of grid resolution or gauge density.

Precipitation variance increases with the mean, so totals are square-root transformed before kriging
and the back-transformed standard error grows with the estimate. This model underestimates how often
heavy rain falls in dry areas, so the error is then calibrated by cross-validation on the gauges.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.functions.dates import days_in_month
from isohyet.functions.sphere import EARTH_RADIUS_M
from isohyet.kernels import krige_areas
from isohyet.operators.day_values import monthly_means
from isohyet.session import get_shuffle_partitions
from isohyet.sizing import bounded_tasks, is_large
from isohyet.spatial.cubes import (
    AXES,
    TOLERANCE_M,
    centroid_aggs,
    explode_nearby_cubes,
    cube_key,
    with_cartesian,
)
from isohyet.spatial.radius import join_within_radius
from isohyet.spatial.sites import LOCATION_KEY, station_sites
from isohyet.workspace import materialize

_MONTH_KEYS = ("obs_year", "obs_month")
_BLOCKS_PER_STEP = 8
# Maximum width of a merged cube, as a fraction of its distance from the node.
_CUBE_PER_DISTANCE = 0.5
_LAG_BINS = 16
# Width of the cubes used to batch nodes for solving, as a multiple of the radius.
_AREA_PER_RADIUS = 2
# Block pairs are aggregated map-side, so large tiles are cheap and reduce row replication.
_TILE_BLOCKS = 8192
# Minimum number of cross-validation errors needed for a reliable calibration.
_MIN_VALIDATION_SAMPLES = 30


@dataclass(frozen=True)
class Variogram:
    """Exponential covariance ``sill * exp(-distance / range_m)`` plus a nugget for per-gauge noise.

    If the semivariance does not level off, the model is linear instead: it has no sill and an
    infinite range, and grows by ``slope`` per metre.
    """

    nugget: float
    sill: float = 0.0
    range_m: float = math.inf
    slope: float = 0.0


def kriged_rainfall_grid(
    observations: DataFrame,
    stations: DataFrame,
    step_degrees: float = 2.5,
    radius_m: float = 400_000.0,
) -> DataFrame:
    """Estimate monthly precipitation totals at the grid nodes that have a gauge within the radius.

    Each gauge needs at least 20 daily values in a month, and its total is scaled to the full month.
    Nodes are cell centres, returned with ``n_stations``, ``estimate`` and ``standard_error``.
    """
    monthly_total = F.col("mean_value") * days_in_month("obs_year", "obs_month")
    gauges = (
        monthly_means(observations.where(F.col("value") >= 0), ["PRCP"])
        .join(station_sites(stations), "station_id")
        .select(*_MONTH_KEYS, *LOCATION_KEY, monthly_total.alias("value"))
    )
    block_size_m = math.radians(step_degrees) * EARTH_RADIUS_M / _BLOCKS_PER_STEP
    nodes = build_grid_nodes(observations.sparkSession, step_degrees)
    n_rows = observations.count()
    with bounded_tasks(observations.sparkSession, n_rows):
        grid = interpolate_totals(gauges, nodes, block_size_m, radius_m)
        return materialize(grid) if is_large(n_rows) else grid


def interpolate_totals(
    gauges: DataFrame, nodes: DataFrame, block_size_m: float, radius_m: float
) -> DataFrame:
    """Krige the square root of ``value`` and return the back-transformed mean and standard error.

    The reported variance is calibrated by leave-one-out cross-validation over the blocks, using a
    linear fit of squared error against model variance.
    """
    blocks = materialize(
        aggregate_gauge_blocks(
            gauges.withColumn("value", F.sqrt("value")), block_size_m
        )
    )
    variogram = fit_variogram(blocks, radius_m)
    cv_estimates = _solve_kriging_systems(
        blocks, blocks, variogram, radius_m, leave_out=True
    )
    validation_df = _back_transform_sqrt(cv_estimates).join(
        blocks, [*_MONTH_KEYS, *LOCATION_KEY]
    )
    intercept, slope = _fit_error_calibration(
        validation_df.withColumn("error", F.expr("estimate - value * value"))
    )
    calibrated_error = F.sqrt(intercept + slope * F.col("standard_error") ** 2)
    totals = _back_transform_sqrt(krige(blocks, nodes, variogram, radius_m))
    return totals.withColumn("standard_error", calibrated_error)


def build_grid_nodes(spark: SparkSession, step_degrees: float) -> DataFrame:
    """Return the cell centres of a global latitude-longitude grid."""
    n_rows = round(180 / step_degrees)
    if not np.isclose(n_rows * step_degrees, 180):
        raise ValueError("step_degrees must divide 180")
    row = F.floor(F.col("id") / (2 * n_rows))
    column = F.col("id") % (2 * n_rows)
    return spark.range(2 * n_rows * n_rows).select(
        ((row + 0.5) * step_degrees - 90).alias("latitude"),
        ((column + 0.5) * step_degrees - 180).alias("longitude"),
    )


def aggregate_gauge_blocks(gauges: DataFrame, block_size_m: float) -> DataFrame:
    """Aggregate gauges by month and block into a centroid, count, mean ``value`` and ``variance``.

    ``spacing_m`` is the root-mean-square distance between two gauges in the block.
    """
    return (
        with_cartesian(gauges)
        .groupBy(*_MONTH_KEYS, cube_key(block_size_m).alias("block"))
        .agg(
            *centroid_aggs(),
            F.count("*").alias("n_gauges"),
            F.var_samp("value").alias("variance"),
            F.sqrt(2 * sum(map(F.var_samp, AXES))).alias("spacing_m"),
            F.avg("value").alias("value"),
        )
        .withColumn("side_m", F.lit(float(block_size_m)))
    )


def fit_variogram(blocks: DataFrame, radius_m: float) -> Variogram:
    """Fit a variogram to same-month block pairs, pooled over all months.

    Spark aggregates the pairs into a few distance bins. A grid search then selects the best range,
    fitting the nugget and sill for each candidate by weighted least squares. If the largest range
    fits best, the linear model (infinite range) is used so the search bound does not limit the fit.
    """
    bins = np.array(
        _empirical_variogram(blocks, radius_m).collect(), dtype=float
    ).reshape(-1, 4)
    distance, nugget_fraction, semivariance, n_pairs = bins.T
    weight = np.sqrt(n_pairs)

    def fit_for_range(range_m: float) -> tuple[float, Variogram]:
        is_linear = math.isinf(range_m)
        distance_term = (
            distance / radius_m if is_linear else 1 - np.exp(-distance / range_m)
        )
        design = np.column_stack([nugget_fraction, distance_term]) * weight[:, None]
        coeffs = np.linalg.lstsq(design, semivariance * weight)[0]
        if (coeffs < 0).any():
            coeffs = np.linalg.lstsq(design * (coeffs > 0), semivariance * weight)[
                0
            ].clip(min=0)
        residual_norm = float(np.linalg.norm(design @ coeffs - semivariance * weight))
        nugget, scale = coeffs.tolist()
        if is_linear:
            return residual_norm, Variogram(nugget, slope=scale / radius_m)
        return residual_norm, Variogram(nugget, scale, range_m)

    # At the largest range, the exponential model is within 0.1% of the linear model.
    ranges = np.geomspace(radius_m / 1000, radius_m * 1000, 121).tolist()
    best_fit = min(map(fit_for_range, ranges), key=lambda result: result[0])[1]
    return fit_for_range(math.inf)[1] if best_fit.range_m == ranges[-1] else best_fit


def krige(
    blocks: DataFrame, nodes: DataFrame, variogram: Variogram, radius_m: float
) -> DataFrame:
    """Estimate monthly values at each of the distinct ``nodes`` from all blocks within the radius.

    The standard error is that of a gauge placed at the node, so it includes the nugget.
    """
    return _solve_kriging_systems(blocks, nodes, variogram, radius_m)


def _back_transform_sqrt(sqrt_estimates: DataFrame) -> DataFrame:
    sqrt_estimate = F.col("estimate")
    variance = F.col("standard_error") ** 2
    stddev = F.sqrt(4 * sqrt_estimate**2 * variance + 2 * variance**2)
    return sqrt_estimates.withColumns(
        {"estimate": sqrt_estimate**2 + variance, "standard_error": stddev}
    )


def _fit_error_calibration(validation_df: DataFrame) -> tuple[float, float]:
    """Fit squared ``error`` against model variance and return a non-negative intercept and slope.

    The line passes through the means of the drier and wetter halves, because least squares would be
    dominated by the few wettest gauges. Spark aggregates samples into four bins per variance doubling.
    """
    squared_error = F.col("error") ** 2
    model_variance = F.col("standard_error") ** 2
    bins = validation_df.groupBy(F.floor(4 * F.log2(model_variance + 1e-9)))
    sums = bins.agg(F.count("*"), F.sum(model_variance), F.sum(squared_error)).collect()
    sums = np.array(sorted(sums), dtype=float).reshape(-1, 4)[:, 1:]
    is_dry = sums[:, 0].cumsum() <= sums[:, 0].sum() / 2
    dry_sums = sums[is_dry].sum(axis=0)
    wet_sums = sums[~is_dry].sum(axis=0)
    if dry_sums[0] < _MIN_VALIDATION_SAMPLES:
        return 0.0, 1.0
    _, delta_variance, delta_mse = wet_sums / wet_sums[0] - dry_sums / dry_sums[0]
    _, mean_variance, mse = (dry_sums + wet_sums) / (dry_sums[0] + wet_sums[0])
    slope = float(np.clip(delta_mse / delta_variance, 0, mse / mean_variance))
    return max(float(mse - slope * mean_variance), 0.0), slope


def _solve_kriging_systems(
    blocks: DataFrame,
    nodes: DataFrame,
    variogram: Variogram,
    radius_m: float,
    leave_out: bool = False,
) -> DataFrame:
    """Solve one kriging system per month and node.

    Nodes in the same cube share one array of nearby blocks, so each block is shuffled a few times
    rather than once per node. ``leave_out`` enables leave-one-out cross-validation: the nodes are
    the blocks themselves, each estimated from the other blocks in the same month.
    """

    def collect_flattened(*columns: str) -> Column:
        return F.flatten(F.collect_list(F.array(*columns)))

    search_radius_m = radius_m + TOLERANCE_M
    cube_side_m = search_radius_m * _AREA_PER_RADIUS
    area_keys = ["cube", *_MONTH_KEYS]
    join_keys = area_keys if leave_out else ["cube"]
    grouped_blocks = explode_nearby_cubes(
        with_cartesian(blocks), search_radius_m, cube_side_m
    ).groupBy(*area_keys)
    grouped_nodes = (
        with_cartesian(nodes)
        .withColumn("cube", cube_key(cube_side_m))
        .groupBy(*join_keys)
    )
    model_params = {
        "radius_m": radius_m,
        "cube_per_distance": _CUBE_PER_DISTANCE,
        "leave_out": leave_out,
        "earth_radius_m": EARTH_RADIUS_M,
        **asdict(variogram),
    }
    return (
        grouped_blocks.agg(
            collect_flattened(*LOCATION_KEY, "n_gauges", "value", "side_m").alias(
                "blocks"
            )
        )
        .join(
            grouped_nodes.agg(collect_flattened(*LOCATION_KEY).alias("nodes")),
            join_keys,
        )
        .repartition(get_shuffle_partitions(blocks.sparkSession), *area_keys)
        .drop("cube")
        .mapInPandas(
            lambda batches: (
                result
                for batch in batches
                for result in krige_areas(batch, **model_params)
            ),
            "obs_year int, obs_month int, latitude double, longitude double, n_stations long, "
            "estimate double, variance double",
        )
        .select(
            *_MONTH_KEYS,
            *LOCATION_KEY,
            "n_stations",
            F.greatest("estimate", F.lit(0.0)).alias("estimate"),
            F.sqrt("variance").alias("standard_error"),
        )
    )


def _empirical_variogram(blocks: DataFrame, radius_m: float) -> DataFrame:
    """Return distance, nugget fraction, semivariance and pair count for up to ``_LAG_BINS + 2`` bins.

    The nugget fraction accounts for the noise reduction from averaging gauges. Within-block
    variance forms a separate bin, at the typical distance between gauges in a block.
    """
    between_blocks = (
        join_within_radius(
            blocks,
            blocks,
            2 * radius_m,
            _MONTH_KEYS,
            tiled=True,
            tile_rows=_TILE_BLOCKS,
        )
        .where(F.col("block_a") < F.col("block_b"))
        .select(
            F.floor(F.col("distance_m") * (_LAG_BINS / (2 * radius_m))).alias("lag"),
            "distance_m",
            ((1 / F.col("n_gauges_a") + 1 / F.col("n_gauges_b")) / 2).alias(
                "noise_share"
            ),
            (F.pow(F.col("value_a") - F.col("value_b"), 2) / 2).alias("semivariance"),
            F.lit(1).alias("n_pairs"),
        )
    )
    within_blocks = blocks.where(F.col("n_gauges") > 1).select(
        F.lit(-1), "spacing_m", F.lit(1.0), "variance", F.col("n_gauges") - 1
    )
    weighted_means = (
        F.sum(F.col(name) * F.col("n_pairs")) / F.sum("n_pairs")
        for name in ("distance_m", "noise_share", "semivariance")
    )
    return (
        between_blocks.union(within_blocks)
        .groupBy("lag")
        .agg(*weighted_means, F.sum("n_pairs"))
        .drop("lag")
    )
