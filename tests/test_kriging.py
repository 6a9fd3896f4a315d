"""Tests for kriging against a direct solution and held-out gauges with known covariance."""

import numpy as np
import pytest

from isohyet.models import kriging
from isohyet.plans.estimates import kriged_rainfall_grid
from tests.builders import (
    make_df,
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
    make_sites_df,
)

GAUGE_SCHEMA = (
    "obs_year int, obs_month int, latitude double, longitude double, value double"
)
NODE_SCHEMA = "latitude double, longitude double"
TRUE_VARIOGRAM = kriging.Variogram(nugget=400.0, sill=10_000.0, range_m=250_000.0)
BLOCK_M, RADIUS_M = 35_000.0, 400_000.0


def compute_covariances(positions_a, positions_b):
    def to_unit_vectors(positions):
        lat, lon = np.radians(positions).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chord_distances = 6_371_000 * np.linalg.norm(
        to_unit_vectors(positions_a)[:, None] - to_unit_vectors(positions_b), axis=2
    )
    return TRUE_VARIOGRAM.sill * np.exp(-chord_distances / TRUE_VARIOGRAM.range_m)


def test_node_estimate_matches_generalised_least_squares_solution(spark):
    positions = [(-17.0, 178.5), (-15.0, -179.0), (-19.0, -178.5)]
    node = [(-17.0, 180.0)]
    values = np.array([900.0, 1100.0, 1300.0])
    rows = [(2017, 1, *position, value) for position, value in zip(positions, values)]
    blocks = kriging.aggregate_gauge_blocks(
        make_df(spark, [*rows, (2017, 1, 0.0, 0.0, 5.0)], GAUGE_SCHEMA), BLOCK_M
    )
    [result] = kriging.krige(
        blocks, make_df(spark, node, NODE_SCHEMA), TRUE_VARIOGRAM, RADIUS_M
    ).collect()

    inverse_cov = np.linalg.inv(
        compute_covariances(positions, positions) + TRUE_VARIOGRAM.nugget * np.eye(3)
    )
    [node_cov] = compute_covariances(node, positions)
    mean = inverse_cov.sum(axis=0) @ values / inverse_cov.sum()
    variance = (
        TRUE_VARIOGRAM.sill + TRUE_VARIOGRAM.nugget - node_cov @ inverse_cov @ node_cov
    )
    variance += (1 - (inverse_cov @ node_cov).sum()) ** 2 / inverse_cov.sum()
    assert result.n_stations == 3
    assert result.estimate == pytest.approx(
        mean + node_cov @ inverse_cov @ (values - mean)
    )
    assert result.standard_error == pytest.approx(np.sqrt(variance))


def test_holdout_estimates_are_accurate_with_calibrated_standard_errors(spark):
    rng = np.random.default_rng(7)
    positions = rng.uniform((40, 0), (52, 16), (260, 2))
    covariance = compute_covariances(
        positions, positions
    ) + TRUE_VARIOGRAM.nugget * np.eye(len(positions))
    fields = rng.multivariate_normal(np.full(len(positions), 1000.0), covariance, 12)
    training_rows = [
        (2017, m + 1, *positions[g], fields[m, g])
        for m in range(12)
        for g in range(60, 260)
    ]
    blocks = kriging.aggregate_gauge_blocks(
        make_df(spark, training_rows, GAUGE_SCHEMA), BLOCK_M
    )

    variogram = kriging.fit_variogram(blocks, RADIUS_M)
    result = kriging.krige(
        blocks, make_df(spark, positions[:60], NODE_SCHEMA), variogram, RADIUS_M
    )

    ground_truth = {
        (m + 1, positions[g, 0]): fields[m, g] for m in range(12) for g in range(60)
    }
    rows = result.collect()
    errors = np.array(
        [row.estimate - ground_truth[row.obs_month, row.latitude] for row in rows]
    )
    assert len(rows) == len(ground_truth)
    assert 0.5 < variogram.range_m / TRUE_VARIOGRAM.range_m < 2
    assert errors.std() < 0.7 * fields.std()
    assert 0.8 < (errors / [row.standard_error for row in rows]).std() < 1.2


def test_standard_errors_are_calibrated_in_dry_and_wet_regions(spark):
    rng = np.random.default_rng(3)
    positions = rng.uniform((40, 0), (52, 16), (260, 2))
    covariance = (
        compute_covariances(positions, positions)
        + TRUE_VARIOGRAM.nugget * np.eye(len(positions))
    ) / 400
    totals = rng.multivariate_normal(15 + 2 * positions[:, 1], covariance, 12) ** 2
    training_rows = [
        (2017, m + 1, *positions[g], totals[m, g])
        for m in range(12)
        for g in range(60, 260)
    ]
    gauges = make_df(spark, training_rows, GAUGE_SCHEMA)
    nodes = make_df(spark, positions[:60], NODE_SCHEMA)
    rows = (
        kriging.interpolate_totals(gauges, nodes, BLOCK_M, RADIUS_M)
        .sort("estimate")
        .collect()
    )

    ground_truth = {
        (m + 1, positions[g, 0]): totals[m, g] for m in range(12) for g in range(60)
    }
    z_scores = [
        (r.estimate - ground_truth[r.obs_month, r.latitude]) / r.standard_error
        for r in rows
    ]
    for quartile_scores in np.array_split(z_scores, 4):
        assert 0.8 < np.sqrt(np.mean(quartile_scores**2)) < 1.25


def test_fits_linear_variogram_when_field_has_no_sill(spark):
    trend_rows = [(2017, 1, 0.0, step / 4, 10.0 * step) for step in range(60)]
    blocks = kriging.aggregate_gauge_blocks(
        make_df(spark, trend_rows, GAUGE_SCHEMA), 1000
    )
    variogram = kriging.fit_variogram(blocks, RADIUS_M)
    assert variogram.range_m == np.inf and variogram.slope > 0
    result = kriging.krige(
        blocks, make_df(spark, [(0.0, 5.1)], NODE_SCHEMA), variogram, RADIUS_M
    ).first()
    assert result.estimate == pytest.approx(204, abs=0.5)


def test_finer_grid_resolves_nearby_gauges(spark):
    positions = {f"S{n}": (0.25, 0.25 + n / 2) for n in range(8)}
    station_series = (
        make_daily_series(f"S{n}", "2016-04-01", "PRCP", [1 + 5 * n] * 20)
        for n in range(8)
    )
    rainfall = make_observations_df(
        spark, [row for rows in station_series for row in rows]
    )
    grid = kriging.kriged_rainfall_grid(
        rainfall, make_sites_df(spark, positions), step_degrees=0.5
    )
    gauge_nodes = grid.where("latitude = 0.25 AND longitude BETWEEN 0 AND 4")
    expected = [(pytest.approx(30 * (1 + 5 * n), rel=0.05),) for n in range(8)]
    assert collect_sorted_rows(gauge_nodes, "estimate") == expected


def test_single_gauge_is_scaled_to_full_month_and_interpolated_within_radius(spark):
    rainfall = make_observations_df(
        spark, make_daily_series("A", "2016-02-01", "PRCP", [10] * 20 + [-9999])
    )
    grid = kriging.kriged_rainfall_grid(
        rainfall, make_sites_df(spark, {"A": (0, 180)}), 2.5, 200_000
    )
    monthly_total = pytest.approx(290.0)
    expected = [
        (lat, lon, monthly_total) for lat in (-1.25, 1.25) for lon in (-178.75, 178.75)
    ]
    assert collect_sorted_rows(grid, "latitude", "longitude", "estimate") == expected


def test_grid_values_are_finite_on_edge_case_tables(spark, awkward_tables):
    grid = kriged_rainfall_grid(spark, awkward_tables).toArrow().to_pandas()
    values = grid[["estimate", "standard_error"]].to_numpy()
    assert len(grid) and np.isfinite(values).all() and (values >= 0).all()
    assert not grid.duplicated(["obs_year", "obs_month", "latitude", "longitude"]).any()
