"""Merge the overlapping or consecutive records of nearby stations into one time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.operators.day_values import pivot_daily_values
from isohyet.schema import CORE_ELEMENTS
from isohyet.sizing import materialize_if_large
from isohyet.spatial.groups import station_site_groups


def merged_site_records(
    observations: DataFrame, stations: DataFrame, link_m: float = 1000.0
) -> DataFrame:
    """Return one daily value per place and core element, along with its source station.

    A place is a connected component of sites with edges of at most ``link_m``, identified by its
    lowest id; a station without a position forms its own place. Of the ``n_stations`` that have a
    value for a day, the one with the longest record of that element supplies it, unadjusted. Ties
    are broken by lowest id.
    """
    # The pivot leaves one row per station-day, so the window stays small regardless of input volume.
    station_window = Window.partitionBy("station_id")
    element_structs = (
        F.struct(
            F.lit(element).alias("element"),
            F.col(element.lower()).alias("value"),
            F.count(element.lower()).over(station_window).alias("record_days"),
        )
        for element in CORE_ELEMENTS
    )
    site_groups = station_site_groups(stations, link_m).select("station_id", "group_id")
    preferred_source = F.min(F.struct(-F.col("record_days"), "station_id", "value"))
    merged = (
        pivot_daily_values(observations)
        .select("station_id", "obs_date", F.array(*element_structs).alias("offers"))
        .join(site_groups, "station_id", "left")
        .select("station_id", "group_id", "obs_date", F.inline("offers"))
        .filter(F.col("value").isNotNull())
        .groupBy(
            F.coalesce("group_id", "station_id").alias("place_id"),
            "element",
            "obs_date",
        )
        .agg(
            preferred_source.value.alias("value"),
            preferred_source.station_id.alias("station_id"),
            F.count("*").alias("n_stations"),
        )
    )
    return materialize_if_large(merged, observations)
