"""Estimate each country's annual temperature signal from a changing set of stations.

A simple mean over stations is biased whenever a mountain station opens or a desert station closes.
Instead, each monthly mean is modelled as a baseline for its *series* (one station and calendar
month) plus a signal for its country and year. Starting from a signal of zero, each iteration fits
the baselines given the signal and then the signal given the baselines.

Both fits are averages, so each iteration is linear in the signal::

    signal[y] <- anomaly[y] + sum over z of weight[y, z] * signal[z]

Here ``anomaly[y]`` is the mean deviation of year y's months from their series means, and
``weight[y, z]`` is the mean share of year z in those series. Both are computed in a single pass.
The iterations then run on one matrix per country, whose size depends only on the number of years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import country_code
from isohyet.operators.day_values import monthly_means


def country_temperature_fit(
    observations: DataFrame, element: str = "TMAX", sweeps: int = 10
) -> DataFrame:
    """Fit the temperature ``signal`` per country and year using ``sweeps`` iterations.

    ``n_months`` is the number of monthly means available for that country and year.
    """

    def update_signal(signal: Column, _: Column) -> Column:
        def update_year(_: Column, terms: Column) -> Column:
            return F.aggregate(
                terms.links,
                terms.anomaly,
                lambda acc, link: acc + link.weight * signal[link.year],
            )

        return F.transform_values("years", update_year)

    year_entry = F.struct("obs_year", F.struct("n_months", "anomaly", "links"))
    initial_signal = F.transform_values("years", lambda _year, _terms: F.lit(0.0))
    fitted_signal = F.aggregate(
        F.array_repeat(F.lit(0), sweeps), initial_signal, update_signal
    )
    return (
        _build_iteration_terms(observations, element)
        .groupBy("country_code")
        .agg(F.map_from_entries(F.collect_list(year_entry)).alias("years"))
        .select(
            "country_code",
            "years",
            F.explode(fitted_signal).alias("obs_year", "signal"),
        )
        .select(
            "country_code",
            "obs_year",
            F.col("years")[F.col("obs_year")].n_months.alias("n_months"),
            "signal",
        )
    )


def _build_iteration_terms(observations: DataFrame, element: str) -> DataFrame:
    """Compute ``n_months``, ``anomaly`` and the year weights (``links``) per country and year."""
    n_months = F.max("n_series")

    def normalize_weight(link: Column) -> Column:
        return link.withField("weight", link.weight / n_months)

    return (
        monthly_means(observations, [element])
        .groupBy("station_id", "obs_month")
        .agg(
            F.collect_list(F.struct("obs_year", "mean_value")).alias("series"),
            F.avg("mean_value").alias("series_mean"),
        )
        .withColumn("years", F.col("series.obs_year"))
        .filter(F.size("years") >= 2)
        .select(country_code(), "years", "series_mean", F.inline("series"))
        .withColumn("year", F.explode("years"))
        .groupBy("country_code", "obs_year", "year")
        .agg(
            F.count("*").alias("n_series"),
            F.avg(F.col("mean_value") - F.col("series_mean")).alias("anomaly"),
            F.sum(1 / F.size("years")).alias("weight"),
        )
        .groupBy("country_code", "obs_year")
        .agg(
            n_months.alias("n_months"),
            F.max(F.when(F.col("year") == F.col("obs_year"), F.col("anomaly"))).alias(
                "anomaly"
            ),
            F.transform(
                F.collect_list(F.struct("year", "weight")), normalize_weight
            ).alias("links"),
        )
    )
