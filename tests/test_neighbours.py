"""Test neighbour comparisons against hand-computed and brute-force results on synthetic data."""

import random
from datetime import date
from statistics import correlation, fmean, median

import pytest
from pytest import approx

from isohyet.spatial import neighbours
from tests.builders import (
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
    make_sites_df,
)
from tests.test_spatial_search import haversine_distance_mm


def make_readings_df(spark, values_by_station):
    series = (
        make_daily_series(station_id, "2016-01-01", "TMAX", values)
        for station_id, values in values_by_station.items()
    )
    return make_observations_df(spark, [row for rows in series for row in rows])


def generate_positions(rng, count, extent_deg):
    def random_position():
        return (
            rng.uniform(0, extent_deg),
            (rng.uniform(-1, 1) * extent_deg / 2) % 360 - 180,
        )

    return {f"S{extent_deg}-{index:04}": random_position() for index in range(count)}


@pytest.fixture(scope="module")
def town():
    """Return positions, values and neighbour distances for a dense date-line cluster with sparse surroundings."""
    rng = random.Random(0)
    positions = generate_positions(rng, 600, 0.1) | generate_positions(rng, 150, 1.5)
    positions |= dict.fromkeys(["twin a", "twin b", "twin c"], (30.0, 30.0))

    def random_value(latitude):
        typical_value = (90 if latitude > 0.07 else 0) + rng.randint(0, 15)
        return rng.choices([typical_value, rng.randint(-200, 300), None], [7, 1, 2])[0]

    values = {
        station_id: [random_value(lat) for _ in range(4)]
        for station_id, (lat, _) in positions.items()
    }
    neighbour_distances_m = {
        station_id: {
            other_id: distance_mm / 1000
            for other_id, other_position in positions.items()
            if other_id != station_id
            and (distance_mm := haversine_distance_mm(position, other_position))
            <= 20_000_000
        }
        for station_id, position in positions.items()
    }
    return positions, values, neighbour_distances_m


def test_temperature_check_matches_brute_force(spark, town):
    positions, values, neighbour_distances_m = town
    expected = []
    for station_id in sorted(values):
        for day, value in enumerate(values[station_id]):
            neighbour_values = [
                values[other_id][day]
                for other_id in neighbour_distances_m[station_id]
                if values[other_id][day] is not None
            ]
            if (
                value is not None
                and len(neighbour_values) >= 2
                and abs(value - median(neighbour_values)) > 80
            ):
                expected.append(
                    (
                        station_id,
                        date(2016, 1, day + 1),
                        value,
                        median(neighbour_values),
                        len(neighbour_values),
                    )
                )
    result_df = neighbours.neighbour_temperature_check(
        make_readings_df(spark, values), make_sites_df(spark, positions)
    )
    assert collect_sorted_rows(result_df) == expected


def test_gap_fill_matches_brute_force(spark, town):
    positions, values, neighbour_distances_m = town
    expected = []
    for station_id in sorted(values):
        observed_days = [
            day for day, value in enumerate(values[station_id]) if value is not None
        ]
        for day in (
            day
            for day in (1, 2)
            if observed_days and observed_days[0] < day < observed_days[-1]
        ):
            neighbour_ids = [
                other_id
                for other_id in neighbour_distances_m[station_id]
                if values[other_id][day] is not None
            ]
            if neighbour_ids and day not in observed_days:
                weights = [
                    max(neighbour_distances_m[station_id][other_id], 100) ** -2
                    for other_id in neighbour_ids
                ]
                weighted_mean = fmean(
                    [values[other_id][day] for other_id in neighbour_ids], weights
                )
                expected.append(
                    (
                        station_id,
                        date(2016, 1, day + 1),
                        approx(weighted_mean, abs=0.01),
                        len(neighbour_ids),
                    )
                )
    result_df = neighbours.temperature_gap_fill(
        make_readings_df(spark, values), make_sites_df(spark, positions)
    )
    assert collect_sorted_rows(result_df) == expected


def test_outlier_is_only_candidate_in_consistent_cluster(spark):
    positions = generate_positions(random.Random(1), 2000, 0.05)
    values = {
        station_id: [100 + n % 40, 100 if n else 300]
        for n, station_id in enumerate(positions)
    }
    daily_tmax_df = neighbours._daily_tmax_with_location(
        make_readings_df(spark, values), make_sites_df(spark, positions)
    )
    candidates_df = neighbours._find_outlier_candidates(
        daily_tmax_df, 20_000.0, 80.0, 2
    )
    assert collect_sorted_rows(candidates_df) == [
        (*next(iter(positions.values())), date(2016, 1, 2))
    ]


def test_difference_equal_to_threshold_is_not_flagged(spark):
    values = {"A": [185, 186, 999], "B": [100, 100, 0], "C": [110, 110, None]}
    stations_df = make_sites_df(spark, {"A": (0, 0), "B": (0, 0.15), "C": (0, -0.15)})
    result_df = neighbours.neighbour_temperature_check(
        make_readings_df(spark, values), stations_df
    )
    assert collect_sorted_rows(result_df) == [("A", date(2016, 1, 2), 186, 105, 2)]


def test_gap_fill_is_limited_to_gaps_of_up_to_fourteen_days(spark):
    values = {
        "A": [0, *[None] * 14, 0, *[None] * 15, 0],
        "near": [10] * 32,
        "far": [60] * 32,
    }
    stations_df = make_sites_df(
        spark, {"A": (0, 0), "near": (0, 0.05), "far": (0, -0.1)}
    )
    # Inverse-square weighting gives four times the weight at half the distance: (4 * 10 + 60) / 5.
    assert collect_sorted_rows(
        neighbours.temperature_gap_fill(make_readings_df(spark, values), stations_df)
    ) == [("A", date(2016, 1, day), approx(20), 2) for day in range(2, 16)]


def test_correlation_requires_thirty_overlapping_days(spark):
    linear = list(range(30))
    quadratic = [day * day for day in range(30)]
    values = {"A": linear, "B": quadratic, "flat": [7] * 30, "late": [None, *linear]}
    stations_df = make_sites_df(spark, dict.fromkeys(values, (0, 0)))
    assert collect_sorted_rows(
        neighbours.neighbour_correlation(make_readings_df(spark, values), stations_df)
    ) == [
        (
            "A",
            "B",
            30,
            approx(14.5 - 8555 / 30),
            approx(correlation(linear, quadratic)),
        ),
        ("A", "flat", 30, approx(7.5), None),
        ("B", "flat", 30, approx(8555 / 30 - 7), None),
    ]
