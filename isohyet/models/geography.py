"""Model monthly mean maximum temperature as a function of location, elevation and season."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.models.linear import LinearModel, fit_linear, with_prediction
from isohyet.operators.day_values import monthly_means
from isohyet.operators.stations import station_attribute
from isohyet.schema import UNKNOWN_ELEVATION
from isohyet.spatial.sites import station_sites
from isohyet.workspace import materialize


def temperature_geography_model(
    observations: DataFrame, stations: DataFrame, first_test_year: int
) -> DataFrame:
    """Train on months before ``first_test_year``; return the rest with ``actual`` and ``predicted``."""
    examples = materialize(build_temperature_examples(observations, stations))
    model = fit_temperature(examples.filter(F.col("obs_year") < first_test_year))
    predictions = predict_temperature(
        examples.filter(F.col("obs_year") >= first_test_year), model
    )
    return predictions.select(
        "station_id", "obs_year", "obs_month", "actual", "predicted"
    )


def build_temperature_examples(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each site's complete months with coordinates, elevation and mean TMAX as ``actual``."""
    with_elevation = stations.filter(F.col("elevation") != UNKNOWN_ELEVATION)
    elevations = station_attribute(with_elevation, "elevation")
    sites = station_sites(stations).join(elevations, "station_id", "left")
    monthly_tmax = monthly_means(observations, ["TMAX"]).withColumnRenamed(
        "mean_value", "actual"
    )
    return monthly_tmax.join(sites, "station_id").drop("element", "n_days")


def fit_temperature(examples: DataFrame) -> LinearModel | None:
    """Fit a linear regression to predict ``actual``, or return None if there are no examples."""
    features = _build_features()
    return fit_linear(examples.withColumns(features), list(features), "actual")


def predict_temperature(locations: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``predicted`` to any DataFrame with coordinates, ``elevation`` and ``obs_month``."""
    features = _build_features()
    with_features = locations.withColumns(features)
    return with_prediction(with_features, "predicted", model and model.estimate()).drop(
        *features
    )


def _build_features() -> dict[str, Column]:
    """Build features for cooling with latitude and elevation, and latitude-scaled seasonality."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    month_angle = F.col("obs_month") * (2 * math.pi / 12)
    features = {
        "northing": latitude,
        "poleward": F.abs(latitude),
        "poleward_squared": latitude * latitude,
        "easting_cos": F.cos(latitude) * F.cos(longitude),
        "easting_sin": F.cos(latitude) * F.sin(longitude),
        "height": F.coalesce("elevation", F.lit(0.0)),
        "height_unknown": F.col("elevation").isNull(),
    }
    for name, harmonic in (("cos", F.cos(month_angle)), ("sin", F.sin(month_angle))):
        features[f"season_{name}_by_hemisphere"] = harmonic * F.signum(latitude)
        features[f"season_{name}_by_latitude"] = harmonic * latitude
    return features
