"""Tests for the neighbour temperature check in areas of normal and high station density."""

import random

from isohyet.spatial.neighbours import neighbour_temperature_check
from tests.builders import collect_sorted_rows, make_sites_df
from tests.test_neighbours import make_readings_df, generate_positions


def test_normal_density_areas_are_partitioned_by_month_not_day(spark, written_plans):
    values = {"A": [100] * 30 + [300, -100], "B": [100] * 32, "C": [110] * 32}
    stations = make_sites_df(spark, {"A": (0, 0), "B": (0, 0.15), "C": (0, -0.15)})
    outliers_df = neighbour_temperature_check(make_readings_df(spark, values), stations)
    assert collect_sorted_rows(
        outliers_df.selectExpr("string(obs_date)", "tmax", "neighbour_median")
    ) == [
        ("2016-01-31", 300, 105),
        ("2016-02-01", -100, 105),
    ]
    plan_lines = "".join(written_plans).splitlines()
    cube_shuffles = [line for line in plan_lines if "hashpartitioning(cube" in line]
    assert cube_shuffles and not any("obs_date" in line for line in cube_shuffles)


def test_mixed_density_results_are_independent_of_density_threshold(spark):
    rng = random.Random(2)
    positions = generate_positions(rng, 100, 0.3) | generate_positions(rng, 200, 1.5)
    values = {
        station_id: [rng.randint(0, 250) for _ in range(3)] for station_id in positions
    }
    inputs = make_readings_df(spark, values), make_sites_df(spark, positions)
    expected = collect_sorted_rows(neighbour_temperature_check(*inputs))
    assert len(expected) > 100
    assert (
        collect_sorted_rows(neighbour_temperature_check(*inputs, crowded_sites=60))
        == expected
    )
