"""Comparing each station's maximum temperatures with those of the stations around it.

Where the result has a row per station rather than per pair, the stations at one spot are pooled
first, so that many ids in one place cost no more than their own rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.dates import year_month
from isohyet.functions.sphere import (
    chord_length_m,
    great_circle_distance_m,
    to_millimetres,
)
from isohyet.joins import lookup_join
from isohyet.operators.day_values import daily_series
from isohyet.sizing import bounded_tasks
from isohyet.spatial.cubes import (
    TOLERANCE_M,
    explode_nearby_cubes,
    cube_key,
    with_cartesian,
)
from isohyet.spatial.distances import PAIR_ID_RENAMES
from isohyet.spatial.radius import join_within_radius
from isohyet.spatial.sites import LOCATION_KEY, normalized_station_sites
from isohyet.workspace import ScratchSpace, materialize

NEIGHBOUR_RADIUS_M = 20_000.0

# Nearer neighbours weigh as much as one at this distance, so that no weight is infinite.
MIN_WEIGHTING_DISTANCE_M = 100.0

# An area with more sites than this in reach in one month is not compared site by site.
DENSE_AREA_THRESHOLD = 1024

# Values are summarised in bins of a fraction of the tolerance; the outermost take all the rest.
_BINS_PER_TOLERANCE, _OUTERMOST_BIN = 8, 128

_AREA_KEY = ["cube", "month"]
_LOCATION_DAY_KEY = [*LOCATION_KEY, "obs_date"]
_LOCATION_A_RENAMES = {"latitude_a": "latitude", "longitude_a": "longitude"}


def neighbour_correlation(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    min_days: int = 30,
) -> DataFrame:
    """Mean difference and Pearson correlation of each two nearby sites over their common days.

    The correlation is null if either series is constant.
    """
    first, second = F.col("first"), F.col("second")
    both_vary = (F.min(first) < F.max(first)) & (F.min(second) < F.max(second))
    pearson = F.try_divide(
        F.covar_pop(first, second), F.stddev_pop(first) * F.stddev_pop(second)
    )
    # Pairing whole months measures a distance once in thirty days. The days of a pair are unpacked
    # inside the joining task, where the aggregation reduces them before any shuffle.
    months = materialize(
        daily_series(observations, "TMAX")
        .withColumn("record_days", F.count("*").over(Window.partitionBy("station_id")))
        .filter(F.col("record_days") >= min_days)
        .groupBy("station_id", year_month("obs_date").alias("month"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("obs_date", "value"))).alias(
                "days"
            )
        )
        .join(normalized_station_sites(stations), "station_id")
    )
    return (
        join_within_radius(months, months, radius_m, ["month"], tiled=True)
        .withColumnsRenamed(PAIR_ID_RENAMES)
        .filter(F.col("station_a") < F.col("station_b"))
        .select("*", F.explode("days_a").alias("obs_date", "first"))
        .withColumn("second", F.try_element_at("days_b", "obs_date"))
        .filter(second.isNotNull())
        .groupBy("station_a", "station_b")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(first - second).alias("mean_difference"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def temperature_gap_fill(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    max_gap_days: int = 14,
) -> DataFrame:
    """An inverse-square-distance ``estimate`` for each day of a short gap that has neighbours.

    Only measured values serve as neighbours, never other estimates.
    """
    previous = F.lag("obs_date").over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    weight = F.pow(F.greatest("distance_m", F.lit(MIN_WEIGHTING_DISTANCE_M)), -2)
    estimate = F.sum(weight * F.col("total_b")) / F.sum(weight * F.col("n_b"))
    with ScratchSpace() as scratch:
        days = scratch.hold(_daily_tmax_with_location(observations, stations))
        gaps = scratch.hold(
            days.withColumn("n_missing", F.datediff("obs_date", previous) - 1)
            .filter(F.col("n_missing").between(1, max_gap_days))
            .withColumn("back", F.explode(F.sequence(F.lit(1), "n_missing")))
            .select(
                "station_id",
                *LOCATION_KEY,
                F.date_sub("obs_date", "back").alias("obs_date"),
            )
        )
        totals = (F.sum("value").alias("total"), F.count("*").alias("n"))
        pooled = scratch.replace(days, days.groupBy(*_LOCATION_DAY_KEY).agg(*totals))
        missing = gaps.select(*_LOCATION_DAY_KEY).distinct()
        estimates = (
            join_within_radius(missing, pooled, radius_m, ["obs_date"], tiled=True)
            .withColumnsRenamed(_LOCATION_A_RENAMES)
            .groupBy(*_LOCATION_DAY_KEY)
            .agg(estimate.alias("estimate"), F.sum("n_b").alias("n_neighbours"))
        )
        filled = lookup_join(gaps, estimates, _LOCATION_DAY_KEY, "inner")
        return materialize(
            filled.select("station_id", "obs_date", "estimate", "n_neighbours")
        )


def neighbour_temperature_check(
    observations: DataFrame,
    stations: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    tolerance: float = 80.0,
    min_neighbours: int = 2,
    crowded_sites: int = DENSE_AREA_THRESHOLD,
) -> DataFrame:
    """The day values that differ by more than ``tolerance`` from the median of their neighbours.

    A site's month travels as one row to every *area*, a cube and a month, in which it may have a
    neighbour. The medians are taken there, so no pair of stations is shuffled. Crowded areas get
    the same result by a way that pairs only doubtful values.
    """
    reach = radius_m + TOLERANCE_M
    limits = (radius_m, tolerance, min_neighbours)
    with bounded_tasks(
        observations.sparkSession, observations.count()
    ), ScratchSpace() as scratch:
        months = scratch.hold(
            _monthly_tmax_arrays_with_location(observations, stations)
        )
        visits = explode_nearby_cubes(with_cartesian(months), reach, 3 * reach).select(
            *months.columns,
            "cube",
            (F.col("cube") == cube_key(3 * reach)).alias("at_home"),
        )
        crowded = scratch.hold(
            visits.groupBy(*_AREA_KEY).count().filter(F.col("count") > crowded_sites)
        )
        if crowded.isEmpty():
            return materialize(_check_areas(visits, *limits))
        in_crowds = _check_dense_areas(
            visits.join(crowded, _AREA_KEY, "semi"), scratch, *limits
        )
        elsewhere = _check_areas(visits.join(crowded, _AREA_KEY, "anti"), *limits)
        return materialize(elsewhere.union(in_crowds))


def _check_areas(
    visits: DataFrame, radius_m: float, tolerance: float, min_neighbours: int
) -> DataFrame:
    """Compare each site that is at home in an area with the others in range there, day by day."""
    site, others = F.col("site"), F.col("others")

    def is_neighbour(other: Column) -> Column:
        distance = great_circle_distance_m(
            site.latitude, site.longitude, other.latitude, other.longitude
        )
        in_range = to_millimetres(distance) <= to_millimetres(F.lit(float(radius_m)))
        return (other.station_id != site.station_id) & in_range

    that_day = F.array_compact(F.transform("near", lambda values: values[F.col("day")]))
    n = F.size(others)
    median = (
        F.get(others, F.shiftright(n - 1, 1)) + F.get(others, F.shiftright(n, 1))
    ) / 2
    return (
        visits.groupBy(*_AREA_KEY)
        .agg(
            F.collect_list(
                F.struct("station_id", *LOCATION_KEY, "at_home", "values")
            ).alias("sites")
        )
        .filter(F.size("sites") > min_neighbours)
        .withColumn(
            "site", F.explode(F.filter("sites", lambda visitor: visitor.at_home))
        )
        .select(
            "month", "site.*", F.filter("sites", is_neighbour)["values"].alias("near")
        )
        .select(
            "month", "station_id", "near", F.posexplode("values").alias("day", "tmax")
        )
        .filter(F.col("tmax").isNotNull())
        # As a plain column, the list would be sorted again for each mention in the filter below.
        .withColumn("others", F.explode(F.array(F.sort_array(that_day))))
        .filter((n >= min_neighbours) & (F.abs(F.col("tmax") - median) > tolerance))
        .select(
            "station_id",
            F.date_add("month", "day").alias("obs_date"),
            "tmax",
            median.alias("neighbour_median"),
            n.cast("long").alias("n_neighbours"),
        )
    )


def _check_dense_areas(
    visits: DataFrame,
    scratch: ScratchSpace,
    radius_m: float,
    tolerance: float,
    min_neighbours: int,
) -> DataFrame:
    """Check the sites that are at home in crowded areas.

    A failure takes half of the neighbours to be off by the tolerance on one side. Counts rule this
    out for most values without pairing any stations. Only the rest are paired, in tiles, and get
    their exact medians.
    """

    def without_own_value(position: str) -> Column:
        """Taking the station's own value out moves every later value forward by one."""
        found = F.col(position)
        return F.when(found < F.col("value"), found).otherwise(
            F.col(f"after_{position}")
        )

    median = (without_own_value("lower") + without_own_value("upper")) / 2
    days = scratch.hold(
        visits.groupBy("station_id", *LOCATION_KEY, "month")
        .agg(F.bool_or("at_home").alias("at_home"), F.first("values").alias("values"))
        .select("*", F.posexplode("values").alias("day", "value"))
        .withColumn("obs_date", F.date_add("month", "day"))
        .filter(F.col("value").isNotNull())
        .select("station_id", *_LOCATION_DAY_KEY, "value", "at_home")
    )
    suspects = scratch.hold(
        _find_outlier_candidates(days, radius_m, tolerance, min_neighbours)
    )
    middles = scratch.hold(_values_around_median(suspects, days, radius_m))
    return (
        days.filter("at_home")
        .join(
            middles.filter(F.col("n_neighbours") >= min_neighbours), _LOCATION_DAY_KEY
        )
        .withColumns({"tmax": F.col("value"), "neighbour_median": median})
        .filter(F.abs(F.col("tmax") - F.col("neighbour_median")) > tolerance)
        .select("station_id", "obs_date", "tmax", "neighbour_median", "n_neighbours")
    )


def _find_outlier_candidates(
    days: DataFrame, radius_m: float, tolerance: float, min_neighbours: int
) -> DataFrame:
    """The spots and dates at which half of the neighbours may be beyond the tolerance.

    A histogram of all values in reach of a large cube tells how many can be that far off, at most.
    The values in a cube so small that all are neighbours tell how many it would take, at least.
    """
    points = with_cartesian(days)
    value = F.col("value")
    reach = radius_m + TOLERANCE_M
    large = 3 * reach
    small = max(chord_length_m(radius_m) / 2, 1e-4)
    scaled = value / (tolerance / _BINS_PER_TOLERANCE or 1.0)
    value_bin = F.floor(
        F.least(F.greatest(scaled, F.lit(-_OUTERMOST_BIN)), F.lit(_OUTERMOST_BIN))
    )
    histograms = (
        explode_nearby_cubes(points, reach, large)
        .groupBy("cube", "obs_date", value_bin)
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("n"),
        )
        .groupBy("cube", "obs_date")
        .agg(F.collect_list(F.struct("low", "high", "n")).alias("bins"))
    )
    placed = points.select(
        *_LOCATION_DAY_KEY,
        value,
        cube_key(large).alias("cube"),
        cube_key(small).alias("cell"),
    )
    crowds = placed.groupBy("cell", "obs_date").agg((F.count("*") - 1).alias("n_close"))

    def n_where(is_off: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            F.filter("bins", is_off).n, F.lit(0).cast("long"), lambda a, b: a + b
        )

    n_warmer = n_where(lambda values: values.high - value >= tolerance)
    n_colder = n_where(lambda values: value - values.low >= tolerance)
    doubtful = (
        lookup_join(placed, histograms, ["cube", "obs_date"], "inner")
        .select(
            *_LOCATION_DAY_KEY, "cell", F.greatest(n_warmer, n_colder).alias("n_off")
        )
        .filter(2 * F.col("n_off") >= max(min_neighbours, 1))
    )
    outnumbered = lookup_join(
        doubtful, crowds.filter("n_close > 2"), ["cell", "obs_date"]
    )
    suspects = outnumbered.filter(2 * F.col("n_off") >= F.coalesce("n_close", F.lit(0)))
    return suspects.select(*_LOCATION_DAY_KEY).distinct()


def _values_around_median(
    suspects: DataFrame, days: DataFrame, radius_m: float
) -> DataFrame:
    """The values at and after the median's two positions, among all in range of each suspect."""
    around = Window.partitionBy(*_LOCATION_DAY_KEY)
    n_neighbours = F.col("n_neighbours")
    positions = {
        "lower": F.floor((n_neighbours + 1) / 2),
        "upper": F.floor(n_neighbours / 2) + 1,
    }
    positions |= {f"after_{name}": position + 1 for name, position in positions.items()}
    return (
        join_within_radius(suspects, days, radius_m, ["obs_date"], tiled=True)
        .withColumnsRenamed(_LOCATION_A_RENAMES)
        .groupBy(*_LOCATION_DAY_KEY, "value_b")
        .agg(F.count("*").alias("n"))
        .withColumn("last_position", F.sum("n").over(around.orderBy("value_b")))
        .withColumn("n_neighbours", F.sum("n").over(around) - 1)
        .groupBy(*_LOCATION_DAY_KEY, "n_neighbours")
        .agg(
            *(
                F.min(
                    F.when(F.col("last_position") >= position, F.col("value_b"))
                ).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _daily_tmax_with_location(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    return daily_series(observations, "TMAX").join(
        normalized_station_sites(stations), "station_id"
    )


def _monthly_tmax_arrays_with_location(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """One row per site and ``month``, its first date, with 31 ``values``; null on missing days."""
    by_day = F.map_from_entries(
        F.collect_list(F.struct(F.dayofmonth("obs_date"), "value"))
    )
    values = F.array(*(F.try_element_at("by_day", F.lit(day)) for day in range(1, 32)))
    return (
        _daily_tmax_with_location(observations, stations)
        .groupBy(
            "station_id", *LOCATION_KEY, F.trunc("obs_date", "month").alias("month")
        )
        .agg(by_day.alias("by_day"))
        .select("station_id", *LOCATION_KEY, "month", values.alias("values"))
    )
