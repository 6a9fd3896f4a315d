"""Scaling tests for splicing station records."""

from isohyet.spatial.splicing import merged_site_records
from tests.builders import (
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
    make_sites_df,
)


def test_task_count_scales_with_observation_count(spark, small_tasks):
    rows = make_daily_series("A", "2015-01-01", "PRCP", [1] * 200)
    rows += make_daily_series("B", "2015-01-01", "PRCP", [2] * 400)
    stations = make_sites_df(spark, {"A": (0, 0), "B": (0, 0.001)})
    merged = merged_site_records(make_observations_df(spark, rows), stations)
    actual = collect_sorted_rows(
        merged, "place_id", "station_id", "value", "n_stations"
    )
    assert actual == [("A", "B", 2, 1)] * 200 + [("A", "B", 2, 2)] * 200
    assert len(merged.inputFiles()) == 6
