"""Tests that breakpoints injected into a synthetic network are detected only where injected."""

import math
import random

import pytest

from isohyet.models.homogenization import homogenize_temperatures
from isohyet.plans.estimates import homogenized_temperature_series
from isohyet.plans.sql import prepend_shared_ctes
from tests.builders import make_observations_df, make_daily_series, make_sites_df
from tests.comparison import assert_same_rows, run_sql

N_MONTHS = 144
POSITIONS = {
    "ONCE": (-17.0, 179.5),
    "TWICE": (-17.5, -179.0),
    "SOUND1": (-16.0, 178.0),
    "SOUND2": (-19.0, -178.0),
    "SOUND3": (-17.0, 179.5),
    "ALONE": (60.0, 10.0),
}
# Step changes injected per station, as {start month index: offset}.
BREAKPOINTS = {
    "ONCE": {48: 30},
    "TWICE": {36: -20, 96: 15},
    "ALONE": {60: 40},
    "UNLISTED": {60: 40},
}


def get_injected_offset(station, month):
    return sum(
        offset
        for start, offset in BREAKPOINTS.get(station, {}).items()
        if month >= start
    )


@pytest.fixture(scope="module")
def homogenized(spark):
    rng = random.Random(6)
    rows = []
    for month in range(N_MONTHS):
        first_day = f"{2000 + month // 12}-{month % 12 + 1:02}-01"
        shared_shift = 25 * (month >= 72)
        shared_signal = (
            200 + 60 * math.sin(month * math.pi / 6) + rng.gauss(0, 15) + shared_shift
        )
        for i, station in enumerate([*POSITIONS, "UNLISTED"]):
            mean = (
                shared_signal
                + 10 * i
                + get_injected_offset(station, month)
                + rng.gauss(0, 2)
            )
            rows += make_daily_series(station, first_day, "TMAX", [mean] * 20)
    result = homogenize_temperatures(
        make_observations_df(spark, rows), make_sites_df(spark, POSITIONS)
    )
    monthly = result.toArrow().to_pandas().sort_values(["obs_year", "obs_month"])
    return dict(iter(monthly.groupby("station_id")))


@pytest.mark.parametrize("station", ["ONCE", "TWICE"])
def test_injected_shifts_are_adjusted_to_latest_segment(homogenized, station):
    monthly = homogenized[station]
    latest_offset = get_injected_offset(station, N_MONTHS)
    expected = [
        latest_offset - get_injected_offset(station, month) for month in range(N_MONTHS)
    ]
    assert list(monthly.adjustment) == pytest.approx(expected, abs=1.5)
    assert monthly.segment.max() == len(BREAKPOINTS[station])
    assert list(monthly.adjusted_value) == pytest.approx(
        list(monthly.mean_value + monthly.adjustment)
    )


@pytest.mark.parametrize("station", ["SOUND1", "SOUND2", "SOUND3"])
def test_shared_shift_and_neighbour_breakpoints_cause_no_adjustment(
    homogenized, station
):
    monthly = homogenized[station]
    assert set(monthly.n_neighbours) == {4}
    assert set(monthly.adjustment) == {0}


@pytest.mark.parametrize("station", ["ALONE", "UNLISTED"])
def test_station_without_neighbours_is_returned_unchanged(homogenized, station):
    monthly = homogenized[station]
    assert len(monthly) == N_MONTHS
    assert set(monthly.n_neighbours) == set(monthly.adjustment) == {0}


def test_every_complete_month_is_returned(spark, awkward_tables):
    complete_months_sql = """
        SELECT station_id, element, obs_year, obs_month, mean_value FROM monthly_means
        WHERE element IN ('TMAX', 'TMIN') AND n_days >= 20
    """
    expected = run_sql(prepend_shared_ctes(complete_months_sql), awkward_tables)
    result = homogenized_temperature_series(spark, awkward_tables)
    assert_same_rows(result.dropna().select(*expected.column_names), expected)
