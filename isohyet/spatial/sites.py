"""Resolve stations to points.

A *site* is a station with one valid position; a *location* is a latitude/longitude pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.sphere import has_valid_position

LOCATION_KEY = ("latitude", "longitude")


def station_sites(stations: DataFrame) -> DataFrame:
    """Return the minimum valid position per station id, dropping ids that have none."""
    return (
        stations.filter(F.col("station_id").isNotNull() & has_valid_position())
        .groupBy("station_id")
        .agg(F.min(F.struct(*LOCATION_KEY)).alias("position"))
        .select("station_id", "position.*")
    )


def normalized_station_sites(stations: DataFrame) -> DataFrame:
    """Return sites with longitude normalized to 0 at the poles and -180 on the antimeridian.

    Co-located sites then have equal coordinates, so a search can treat any number of them as a
    single point.
    """
    longitude = (
        F.when(F.abs("latitude") == 90, 0.0)
        .when(F.col("longitude") == 180, -180.0)
        .otherwise(F.col("longitude"))
    )
    return station_sites(stations).withColumn("longitude", longitude)


def first_n_per_location(sites: DataFrame, n: int, on: Sequence[str] = ()) -> DataFrame:
    """Keep the ``n`` lowest ids per location; no others can be top ``n`` by distance and id."""
    location_window = Window.partitionBy(*on, *LOCATION_KEY).orderBy("station_id")
    return (
        sites.withColumn("nth", F.row_number().over(location_window))
        .filter(F.col("nth") <= n)
        .drop("nth")
    )
