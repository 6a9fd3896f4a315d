"""Edge-case tests for climate statistics, using series with easily verified results."""

import datetime as dt
import random
import statistics

import pytest

from isohyet.operators import extremes, quality
from isohyet.operators.clipping import sigma_clip
from isohyet.operators.country_signal import country_temperature_fit
from isohyet.operators.day_values import pivot_daily_values
from tests.builders import (
    make_df,
    make_observation,
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
)


def test_daily_value_is_extreme_of_valid_observations(spark):
    obs_date = "2017-01-05"
    values = (1, 2, "nan", "-inf", None)
    rows = [
        make_observation("A", obs_date, element, v)
        for element in ("TMAX", "TMIN")
        for v in values
    ]
    rows += [
        make_observation("A", obs_date, "TMAX", 99, quality_flag="X"),
        make_observation(None, obs_date, "TMAX", 5),
    ]
    daily_values = pivot_daily_values(make_observations_df(spark, rows))
    assert collect_sorted_rows(daily_values, "station_id", "tmax", "tmin", "prcp") == [
        ("A", 2.0, 1.0, None)
    ]


def test_dry_spell_spans_year_boundary_but_not_missing_day(spark):
    rainfall = make_observations_df(
        spark,
        make_daily_series("A", "2016-12-30", "PRCP", [0, 9, 0, None, 0, 0, 0, 10, 0]),
    )
    longest_spell = ("A", 3, dt.date(2016, 12, 30), dt.date(2017, 1, 1), 3)
    assert collect_sorted_rows(extremes.dry_spells(rainfall)) == [longest_spell]


def test_wet_period_is_assigned_to_its_end_year(spark):
    rainfall = make_observations_df(
        spark,
        make_daily_series("A", "2016-12-28", "PRCP", [5, 1, 1, 1, 1, 5, None, 900]),
    )
    assert collect_sorted_rows(extremes.wettest_periods(rainfall)) == [
        ("A", 2017, 9.0, dt.date(2017, 1, 1))
    ]


def test_record_breaking_days_excludes_ties(spark):
    temperatures = make_observations_df(
        spark, make_daily_series("A", "2017-01-01", "TMAX", [1, 7, 7, 7, 8])
    )
    expected = ("A", dt.date(2017, 1, 5), 8.0, 7.0, dt.date(2017, 1, 2))
    assert collect_sorted_rows(
        extremes.record_breaking_days(temperatures, min_history=2)
    ) == [expected]


def test_completeness_covers_full_leap_year(spark):
    observations = make_observations_df(
        spark, make_daily_series("A", "2016-01-01", "SNOW", [0, *[None] * 364, 0])
    )
    completeness = quality.station_year_completeness(observations)
    assert collect_sorted_rows(completeness) == [("A", "SNOW", 2016, 2, 2 / 366, 364)]


def test_country_signal_is_not_biased_by_new_cold_station(spark):
    signal = {2010: 0, 2011: 4, 2012: -2, 2013: 6}
    rows = []
    for year, anomaly in signal.items():
        rows += make_daily_series(
            "NZ-WARM", f"{year}-01-01", "TMAX", [300 + anomaly] * 25
        )
        if year >= 2012:
            rows += make_daily_series(
                "NZ-COLD", f"{year}-01-01", "TMAX", [-100 + anomaly] * 25
            )
    fitted = country_temperature_fit(make_observations_df(spark, rows), sweeps=40)
    actual = dict(collect_sorted_rows(fitted, "obs_year", "signal"))
    assert {year: actual[year] - actual[2010] for year in actual} == pytest.approx(
        signal, abs=1e-6
    )


def reference_sigma_clip(values):
    inliers = values
    while True:
        mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
        next_inliers = [
            value for value in inliers if abs(value - mean) <= 3 * stddev + 1e-6
        ]
        if len(next_inliers) == len(inliers):
            return len(inliers), len(values) - len(inliers), mean, stddev
        inliers = next_inliers


@pytest.mark.parametrize("max_bins_in_row", [10_000, 20, 0])
def test_in_row_and_distributed_sigma_clipping_match_reference(spark, max_bins_in_row):
    rng = random.Random(3)
    groups = {
        "cascade": [rng.gauss(0, 1) for _ in range(80)] + [30.0, -900.0, 1e12],
        "constant": [0.1] * 40,
        "constant but one": [5.0] * 40 + [6.0],
        "repeats": [float(rng.randrange(8)) for _ in range(500)] + [-9999.0] * 3,
        "too few": [1.0] * 29,
    }
    values = make_df(
        spark, [(k, v) for k in groups for v in groups[k]], "name string, value double"
    )
    clipped = collect_sorted_rows(
        sigma_clip(values, ["name"], 3.0, 30, max_bins_in_row)
    )
    assert [name for name, *_ in clipped] == list(groups)[:-1]
    for name, *stats in clipped:
        assert stats == pytest.approx(reference_sigma_clip(groups[name]), abs=1e-9)
