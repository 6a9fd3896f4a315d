"""Identify climate types by clustering the calendar-month means of all stations."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import obs_month
from isohyet.models.linear import feature_vector
from isohyet.operators.day_values import MIN_DAYS_PER_MONTH, pivot_daily_values
from isohyet.schema import CLIMATE_ELEMENTS
from isohyet.workspace import materialize

_MAX_ITERATIONS = 1000
_COLUMNS = [element.lower() for element in CLIMATE_ELEMENTS]
MEASURES = [f"mean_{column}" for column in _COLUMNS]


def climate_types(
    observations: DataFrame, n_types: int = 6, seed: int = 0
) -> DataFrame:
    """Return the means and ``climate_type`` per station and calendar month; type 0 is coldest."""
    return cluster_climates(monthly_climates(observations), n_types, seed)


def monthly_climates(observations: DataFrame) -> DataFrame:
    """Average TMAX, TMIN and PRCP per station and calendar month, requiring enough days of each."""
    return (
        pivot_daily_values(observations, CLIMATE_ELEMENTS)
        .groupBy("station_id", obs_month())
        .agg(
            *(
                F.avg(column).alias(measure)
                for column, measure in zip(_COLUMNS, MEASURES)
            ),
            F.least(*map(F.count, _COLUMNS)).alias("n_days"),
        )
        .filter(F.col("n_days") >= MIN_DAYS_PER_MONTH)
        .drop("n_days")
    )


def cluster_climates(climates: DataFrame, n_types: int, seed: int = 0) -> DataFrame:
    """Add ``climate_type`` by running k-means on the standardised measures."""
    climates = materialize(climates)
    means, stddevs = climates.agg(
        F.array(*map(F.avg, MEASURES)), F.array(*map(F.stddev_pop, MEASURES))
    ).first()
    if None in means:
        return climates.withColumn("climate_type", F.lit(None).cast("int"))
    z_scores = list(map(_standardise, map(F.col, MEASURES), means, stddevs))
    model = KMeans(k=n_types, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01).fit(
        climates.select(feature_vector(z_scores))
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"k-means did not converge in {_MAX_ITERATIONS} iterations")
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum((z - c) ** 2 for z, c in zip(z_scores, centroid))
            for centroid in centroids
        )
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return climates.withColumn("climate_type", nearest.cast("int"))


def _standardise(value: Column, mean: float, deviation: float) -> Column:
    """Return the z-score, or zero if the column is constant up to floating-point noise."""
    return (value - mean) / deviation if deviation > 1e-9 * abs(mean) else F.lit(0.0)
