"""Scaling tests for quality control across multiple date ranges."""

from isohyet.jobs.quality_control import run_quality_control
from tests.builders import make_observations_df, collect_sorted_rows, make_daily_series


def test_detects_spikes_anywhere_in_a_date_range_with_one_shuffle(
    spark, tmp_path, small_tasks, written_plans
):
    rows = make_daily_series("A", "1969-10-01", "TMAX", [100, 300, 100] * 80)
    rows += make_daily_series("A", "1969-10-01", "TMIN", [0, 350, 0] * 80)
    accepted, quarantine = run_quality_control(
        make_observations_df(spark, rows * 2), str(tmp_path)
    )
    assert collect_sorted_rows(quarantine) == sorted(
        (*row, "spike") for row in rows if row[3] >= 300
    )
    assert collect_sorted_rows(accepted) == sorted(row for row in rows if row[3] < 300)
    assert [plan.count("Exchange") for plan in written_plans] == [1]
