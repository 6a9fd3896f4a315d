"""Tests for the distance formula against closed-form results and the metric axioms."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.spatial import distances
from isohyet.spatial.closest import closest_station_pair
from tests.builders import make_df, collect_sorted_rows, make_sites_df

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def compute_distances(spark, point_pairs, formula="standard"):
    df = make_df(spark, point_pairs, "a double, b double, c double, d double")
    result = distances.with_distance(
        df, lat1="a", lon1="b", lat2="c", lon2="d", formula=formula
    )
    return [row.distance_m for row in result.collect()]


def test_distances_match_known_central_angles(spark):
    angles = {
        (10, 20, 10, 20): 0,
        (-40, 179.5, -41, 179.5): 1,
        (0, 179.5, 0, -179.5): 1,
        (60, 0, 60, 180): 60,
        (0, 0, 60, 180): 120,
        (0, 0, 0, 180): 180,
    }
    expected = [angle * METRES_PER_DEGREE for angle in angles.values()]
    assert compute_distances(spark, angles) == pytest.approx(expected, abs=0.001)


def test_null_or_nan_coordinate_returns_null_distance(spark):
    assert compute_distances(spark, [(None, 0, 0, 0), (0, 0, 0, math.nan)]) == [
        None,
        None,
    ]


def test_one_cosine_formula_is_asymmetric_and_capped(spark):
    forward, reverse = compute_distances(
        spark, [(0, 0, 60, 180), (60, 180, 0, 0)], "one_cosine"
    )
    assert (forward, reverse) == pytest.approx(
        (180 * METRES_PER_DEGREE, 120 * METRES_PER_DEGREE)
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=3, max_size=12
    )
)
def test_distance_matrix_satisfies_metric_axioms(spark, positions):
    sites = {f"S{i}": position for i, position in enumerate(positions)}
    rows = collect_sorted_rows(distances.distance_matrix(make_sites_df(spark, sites)))
    matrix = {(a, b): distance for a, b, distance, _ in rows}
    assert len(rows) == len(sites) ** 2
    assert all(distance <= one_cosine + 0.001 for _, _, distance, one_cosine in rows)
    for (a, b), distance in matrix.items():
        assert matrix[a, a] == 0
        assert distance == pytest.approx(matrix[b, a], abs=0.001)
        assert all(distance <= matrix[a, via] + matrix[via, b] + 1 for via in sites)


def test_pairwise_distances_on_tiny_archive(tiny):
    pairs = distances.pairwise_distances(tiny.stations())
    assert collect_sorted_rows(pairs.groupBy("country_code").count()) == [
        ("NZ", 3),
        ("US", 1),
    ]
    nz_pairs = pairs.filter("country_code = 'NZ'")
    assert collect_sorted_rows(distances.distinct_distances(nz_pairs)) == [(111_195, 2)]
    assert distances.pairwise_distances(tiny.stations(), within="gsn_flag").count() == 1


@pytest.mark.parametrize(
    ("exclude_colocated", "expected"),
    [
        (True, ("NZT00000001", "NZT00000002", pytest.approx(METRES_PER_DEGREE))),
        (False, ("NZT00000002", "NZT00000003", 0.0)),
    ],
)
def test_closest_pair_on_tiny_archive(tiny, exclude_colocated, expected):
    closest = closest_station_pair(tiny.stations(), exclude_colocated=exclude_colocated)
    assert collect_sorted_rows(closest)[0] == ("NZ", *expected)
