"""Scaling tests for computing the wettest periods of a large archive."""

from datetime import date

from isohyet.operators.extremes import wettest_periods
from tests.builders import make_observations_df, collect_sorted_rows, make_daily_series


def test_task_count_scales_with_observation_count(spark, small_tasks):
    station_ids = [f"S{i:03}" for i in range(100)]
    rows = [
        row
        for station_id in station_ids
        for row in make_daily_series(station_id, "2015-01-01", "PRCP", range(6))
    ]
    result = wettest_periods(make_observations_df(spark, rows))
    assert collect_sorted_rows(result) == [
        (station_id, 2015, 15, date(2015, 1, 6)) for station_id in station_ids
    ]
    assert len(result.inputFiles()) == 6
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
