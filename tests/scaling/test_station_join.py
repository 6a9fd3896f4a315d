"""Tests for joining stations to observations that are skewed towards one station."""

import re

from pyspark.sql import functions as F

from isohyet.operators.stations import stations_with_observations
from tests.builders import (
    make_df,
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
    make_sites_df,
)
from tests.cluster_like import NO_BROADCAST_CONF


def run_station_join(spark, rows):
    stations = make_sites_df(spark, {"busy": (0, 0), "silent": (1, 1)})
    inventory = make_df(spark, [("busy", "PRCP")], "station_id string, element string")
    stations_with_duplicates = stations.union(
        make_sites_df(spark, {"busy": (2, 2), None: (3, 3)})
    )
    return stations_with_observations(
        stations_with_duplicates, inventory, make_observations_df(spark, rows)
    )


def test_skewed_station_is_distributed_across_partitions(spark, small_tasks):
    rows = make_daily_series("busy", "2015-01-01", "PRCP", range(1000))
    result = run_station_join(
        spark, rows + make_daily_series(None, "2015-01-01", "PRCP", range(50))
    )
    hot_key_rows = [
        ("busy", latitude, value) for latitude in (0, 2) for value in range(1000)
    ]
    actual = collect_sorted_rows(result, "station_id", "latitude", "value")
    assert actual == [(None, 3, None), *hot_key_rows, ("silent", 1, None)]
    partition_sizes = (
        result.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_sizes, "count")) < (700,)


def test_sort_merge_join_buffers_stations_not_observations(spark, settings, capsys):
    with settings(NO_BROADCAST_CONF):
        run_station_join(
            spark, make_daily_series("busy", "2015-01-01", "PRCP", [1])
        ).explain()
    left_scan = re.search(
        r"SortMergeJoin.*Inner[\s\S]*?(Scan.*)", capsys.readouterr().out
    )[1]
    assert "obs_date" in left_scan
