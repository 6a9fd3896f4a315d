"""Homogenize temperature series by removing level shifts from station moves or instrument changes.

Neighbouring stations share weather but not these shifts, so a breakpoint appears as a step in the
difference between a station's monthly anomalies and its neighbours' (Alexandersson, "A homogeneity
test applied to precipitation data", 1986). Each iteration finds the strongest step in every
segment, accepts it unless steps at neighbouring stations could explain it, and adjusts all segments
to the level of the latest. This repeats against the adjusted neighbours until no breakpoint is found.

Neighbours are aggregated by *region*, a cube whose side is a third of the radius. This includes
every station in range without a pairwise station join, so the cost is linear at any network density.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.joins import lookup_join
from isohyet.operators.climate import monthly_anomalies
from isohyet.schema import TEMPERATURE_ELEMENTS
from isohyet.spatial.cubes import centroid_aggs, cube_key, with_cartesian
from isohyet.spatial.radius import join_within_radius
from isohyet.spatial.sites import station_sites
from isohyet.workspace import ScratchSpace, materialize

_SERIES_KEYS = ("station_id", "element")
_MONTHLY_COLUMNS = (*_SERIES_KEYS, "obs_year", "obs_month", "mean_value")
_REGIONS_PER_RADIUS = 3

# A step must exceed the shift expected from neighbours' steps by this factor to be a breakpoint.
_NEIGHBOUR_STEP_MARGIN = 2


@dataclass(frozen=True)
class BreakTest:
    """Thresholds for detecting breakpoints in a station-minus-neighbours difference series."""

    radius_m: float = 1_000_000.0
    min_neighbours: int = 2
    min_segment_months: int = 12
    # In raw units (tenths of a degree).
    min_jump: float = 5.0
    # Well above the 1% critical value for independent months (about 3.6) to allow for autocorrelation.
    min_t: float = 5.0


def homogenize_temperatures(
    observations: DataFrame, stations: DataFrame, break_test: BreakTest = BreakTest()
) -> DataFrame:
    """Return every complete TMAX and TMIN month with its ``adjustment`` and ``adjusted_value``.

    ``segment`` is the number of breakpoints before the month; the latest segment is never adjusted.
    ``n_neighbours`` counts the stations in range that have an anomaly for the month. A month with
    too few neighbours or no climate normal still receives its segment's adjustment.
    """
    region = cube_key(break_test.radius_m / _REGIONS_PER_RADIUS)
    sites = with_cartesian(station_sites(stations)).withColumn("region", region)
    adjusted_value = (F.col("mean_value") + F.col("adjustment")).alias("adjusted_value")
    with ScratchSpace() as scratch:
        anomalies = scratch.hold(
            monthly_anomalies(observations, TEMPERATURE_ELEMENTS)
            .withColumn("month", F.col("obs_year") * 12 + F.col("obs_month"))
            .join(sites, "station_id", "left")
        )
        adjusted_df = _compute_adjustments(
            _segment_series(scratch, anomalies, break_test)
        )
        columns = (
            *_MONTHLY_COLUMNS,
            "n_neighbours",
            "segment",
            "adjustment",
            adjusted_value,
        )
        return materialize(adjusted_df.select(*columns))


def _segment_series(
    scratch: ScratchSpace, anomalies: DataFrame, break_test: BreakTest
) -> DataFrame:
    """Iteratively split each series at its strongest steps until no breakpoints remain."""
    links = scratch.hold(
        _build_region_links(
            anomalies.dropna(subset=["region", "anomaly"]), break_test.radius_m
        )
    )
    monthly_df = _compare_to_neighbours(anomalies, links, break_test.min_neighbours)
    segmented_df = anomalies
    while True:
        steps_df = scratch.replace(
            segmented_df, _with_strongest_step(monthly_df, break_test)
        )
        if steps_df.dropna(subset="step_month").isEmpty():
            return steps_df
        segmented_df = scratch.hold(
            _compute_adjustments(_split_at_breakpoints(steps_df, links))
        )
        if segmented_df.filter("breaks").isEmpty():
            return steps_df
        scratch.release(steps_df)
        monthly_df = _update_neighbour_differences(segmented_df, links).select(
            *monthly_df.columns
        )


def _build_region_links(points: DataFrame, radius_m: float) -> DataFrame:
    """Return region pairs in range, with a weight that decays linearly from 1 to 0 at the radius."""
    regions = points.groupBy("region").agg(*centroid_aggs())
    return join_within_radius(regions, regions, radius_m).select(
        F.col("region_a").alias("target"),
        F.col("region_b").alias("region"),
        (1 - F.col("distance_m") / radius_m).alias("weight"),
    )


def _with_neighbour_sums(
    monthly_df: DataFrame, links: DataFrame, value: Column
) -> DataFrame:
    """Add the count, total weight and weighted sum of the neighbours' non-null values."""
    keys = ["region", "element", "month"]
    neighbourhood_sums = (
        monthly_df.filter(value.isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.sum(value).alias("total"))
        .join(links, "region")
        .groupBy(F.col("target").alias("region"), "element", "month")
        .agg(
            F.sum("n").alias("others_n"),
            F.sum(F.col("weight") * F.col("n")).alias("others_weight"),
            F.sum(F.col("weight") * F.col("total")).alias("others_sum"),
        )
    )
    own_count = value.isNotNull().cast("int")
    own_terms = {
        "others_n": own_count,
        "others_weight": own_count,
        "others_sum": F.zeroifnull(value),
    }
    sums_excluding_self = {
        name: F.zeroifnull(F.col(name) - term) for name, term in own_terms.items()
    }
    return lookup_join(monthly_df, neighbourhood_sums, keys).withColumns(
        sums_excluding_self
    )


def _compare_to_neighbours(
    anomalies: DataFrame, links: DataFrame, min_neighbours: int
) -> DataFrame:
    """Initialize each series as one unadjusted segment with its ``difference`` from its neighbours."""
    difference = F.when(
        F.col("others_n") >= min_neighbours,
        F.col("anomaly") - F.try_divide("others_sum", "others_weight"),
    )
    return _with_neighbour_sums(anomalies, links, F.col("anomaly")).select(
        *_MONTHLY_COLUMNS,
        "month",
        "region",
        F.col("others_n").alias("n_neighbours"),
        F.col("others_weight").alias("neighbour_weight"),
        difference.alias("raw_difference"),
        difference.alias("difference"),
        F.lit(0).alias("segment"),
    )


def _update_neighbour_differences(monthly_df: DataFrame, links: DataFrame) -> DataFrame:
    """Apply the neighbours' adjustments to ``difference``, aggregating only the few non-zero ones."""
    sums_df = _with_neighbour_sums(monthly_df, links, F.nullifzero("adjustment"))
    neighbour_adjustment = F.try_divide("others_sum", "neighbour_weight")
    return sums_df.withColumn(
        "difference", F.col("raw_difference") - neighbour_adjustment
    )


def _with_strongest_step(monthly_df: DataFrame, break_test: BreakTest) -> DataFrame:
    """Add the ``step_month`` and ``step_size`` of each segment's best split, or null if none qualifies.

    The best split maximizes the two-sample t-statistic. ``step_month`` is the first month after it.
    """
    segment_window = Window.partitionBy(*_SERIES_KEYS, "segment")
    preceding_window = segment_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    moments = {
        "n": F.count("difference").over(segment_window),
        "mean": F.avg("difference").over(segment_window),
        "variance": F.var_pop("difference").over(segment_window),
        "n_before": F.count("difference").over(preceding_window),
        "mean_before": F.avg("difference").over(preceding_window),
    }
    n, mean, variance, n_before, mean_before = map(F.col, moments)
    step_size = F.abs(F.try_divide((mean - mean_before) * n, n - n_before))
    explained_sum_sq = F.try_divide(
        step_size * step_size * n_before * (n - n_before), n
    )
    is_candidate = (
        F.col("difference").isNotNull()
        & (F.least(n_before, n - n_before) >= break_test.min_segment_months)
        & (step_size >= break_test.min_jump)
        & (
            explained_sum_sq * (n - 2)
            >= break_test.min_t**2 * (n * variance - explained_sum_sq)
        )
    )
    step = F.struct(
        explained_sum_sq,
        F.col("month").alias("step_month"),
        step_size.alias("step_size"),
    )
    return (
        monthly_df.withColumns(moments)
        .withColumn("step", F.max(F.when(is_candidate, step)).over(segment_window))
        .select(*monthly_df.columns, "step.step_month", "step.step_size")
    )


def _split_at_breakpoints(steps_df: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``breaks`` and start a new ``segment`` at each step that neighbours' steps cannot explain.

    A neighbour's step shifts the difference series in proportion to its weight. Steps at different
    neighbours are independent, so their combined effect (``echo``) is the root sum of squares.
    """
    squared_links = links.withColumn("weight", F.pow("weight", 2))
    neighbour_effect = F.try_divide(F.sqrt(F.abs("others_sum")), "neighbour_weight")
    max_neighbour_effect = F.max(
        F.when(F.col("difference").isNotNull(), neighbour_effect)
    )
    is_breakpoint = F.col("breaks") & (F.col("month") == F.col("step_month"))
    n_new_breakpoints = F.count_if(is_breakpoint).over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("month")
    )
    return (
        _with_neighbour_sums(steps_df, squared_links, F.pow("step_size", 2))
        .repartition(*_SERIES_KEYS)
        .withColumn(
            "echo",
            max_neighbour_effect.over(Window.partitionBy(*_SERIES_KEYS, "segment")),
        )
        .withColumn(
            "breaks", F.col("step_size") > _NEIGHBOUR_STEP_MARGIN * F.col("echo")
        )
        .withColumn("segment", (F.col("segment") + n_new_breakpoints).cast("int"))
        .select(*steps_df.columns, "breaks")
    )


def _compute_adjustments(monthly_df: DataFrame) -> DataFrame:
    """Compute the ``adjustment`` that aligns each segment's mean difference with the latest one's."""
    latest_level = F.max_by("level", "month").over(Window.partitionBy(*_SERIES_KEYS))
    return (
        monthly_df.repartition(*_SERIES_KEYS)
        .withColumn(
            "level",
            F.avg("difference").over(Window.partitionBy(*_SERIES_KEYS, "segment")),
        )
        .withColumn("adjustment", F.zeroifnull(latest_level - F.col("level")))
        .drop("level")
    )
