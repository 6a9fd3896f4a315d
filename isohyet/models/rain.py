"""Predict the probability of a wet day from a station's precipitation up to the previous day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.models.linear import fit_logistic, with_prediction
from isohyet.operators.day_values import daily_series
from isohyet.schema import WET_DAY_PRCP
from isohyet.workspace import materialize

FEATURES = ("wet_yesterday", "amount_yesterday", "wet_two_days_ago", "station_wetness")

# Pseudocounts that smooth the wet-day odds so a new station's first few days do not dominate.
PRIOR_WET_DAYS = 10
PRIOR_DRY_DAYS = 20


def predict_next_day_rain(observations: DataFrame, first_test_year: int) -> DataFrame:
    """Train on days before ``first_test_year``; return the rest with ``wet`` and its ``probability``."""
    features_df = materialize(build_rain_features(observations))
    model = fit_logistic(
        features_df.filter(F.year("obs_date") < first_test_year), FEATURES, "wet"
    )
    test_df = features_df.filter(F.year("obs_date") >= first_test_year)
    return with_prediction(test_df, "probability", model and model.probability()).drop(
        *FEATURES
    )


def build_rain_features(observations: DataFrame) -> DataFrame:
    """Build features for each observed day that directly follows another, using only earlier days."""
    station_window = Window.partitionBy("station_id").orderBy("obs_date")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    is_wet = F.col("value") >= WET_DAY_PRCP
    lag_days = [
        F.datediff("obs_date", F.lag("obs_date", n).over(station_window))
        for n in (1, 2)
    ]
    log2_amount = F.floor(
        F.log2(F.greatest(F.lag("value").over(station_window), F.lit(0.0)) + 1)
    )
    wet_odds = (F.count_if(is_wet).over(preceding_window) + PRIOR_WET_DAYS) / (
        F.count_if(~is_wet).over(preceding_window) + PRIOR_DRY_DAYS
    )
    return (
        daily_series(observations, "PRCP")
        .select(
            "station_id",
            "obs_date",
            is_wet.alias("wet"),
            F.lag(is_wet).over(station_window).alias("wet_yesterday"),
            F.least(log2_amount, F.lit(10)).alias("amount_yesterday"),
            (F.lag(is_wet, 2).over(station_window) & lag_days[1].eqNullSafe(2)).alias(
                "wet_two_days_ago"
            ),
            F.rint(10 * F.log(wet_odds)).alias("station_wetness"),
            (lag_days[0] == 1).alias("follows_a_day"),
        )
        .filter("follows_a_day")
        .drop("follows_a_day")
    )
