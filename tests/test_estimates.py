"""Tests that sketch and sampling estimates stay within their documented error bounds."""

import math

import numpy as np
import pytest

from isohyet.operators import estimates
from isohyet.plans import estimates as reports
from isohyet.sources.tables import Tables
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql

STATIONS_BY_SCOPE_SQL = """
    SELECT element, coalesce(year(obs_date)::VARCHAR, 'all') AS scope,
           count(DISTINCT station_id) AS n
    FROM daily
    WHERE station_id IS NOT NULL AND obs_date IS NOT NULL
      AND element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')
    GROUP BY element, ROLLUP (year(obs_date))
"""


def load_sorted_rainfall(tables_dir, least):
    statement = f"""
        SELECT station_id[1:2] AS country, list(value ORDER BY value) AS amounts
        FROM daily
        WHERE element = 'PRCP' AND station_id IS NOT NULL AND quality_flag IS NULL
          AND isfinite(value) AND value >= {least}
        GROUP BY country
    """
    rows = run_sql(statement, tables_dir).to_pylist()
    return {row["country"]: np.array(row["amounts"]) for row in rows}


def test_approx_station_counts_are_within_tolerance(spark, any_tables):
    exact = run_sql(STATIONS_BY_SCOPE_SQL, any_tables).to_pylist()
    estimated = collect_sorted_rows(
        reports.approx_reporting_stations(spark, any_tables)
    )
    assert {(element, scope): n for element, scope, n in estimated} == pytest.approx(
        {(row["element"], row["scope"]): row["n"] for row in exact}, rel=0.05, abs=2
    )


def test_merging_overlapping_sketches_does_not_double_count(spark):
    def build_sketches(start, end):
        columns = [
            "string(id) AS station_id",
            "DATE '2017-01-01' AS obs_date",
            "'PRCP' AS element",
        ]
        return estimates.reporting_station_sketches(
            spark.range(start, end).selectExpr(*columns)
        )

    sketches = build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    estimated = estimates.estimate_reporting_stations(sketches)
    assert [n for _, _, n in collect_sorted_rows(estimated)] == pytest.approx(
        [300_000] * 2, rel=0.02
    )


def test_rainfall_quantiles_are_within_rank_error(spark, any_tables):
    exact = load_sorted_rainfall(any_tables, least=10)
    rows = collect_sorted_rows(reports.approx_rainfall_quantiles(spark, any_tables))
    assert {row[0]: row[1] for row in rows} == {
        country: len(exact[country]) for country in exact
    }
    for country, n_values, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(exact[country] == value) + 1
            assert np.abs(ranks - probability * n_values).min() <= 0.002 * n_values + 1


def test_sampled_rainfall_mean_is_within_sampling_error(spark, any_tables):
    exact = load_sorted_rainfall(any_tables, least=-1e300)
    rows = collect_sorted_rows(reports.sampled_rainfall_estimate(spark, any_tables))
    assert {row[0]: row[1] for row in rows} == {
        country: len(exact[country]) for country in exact
    }
    for country, n_values, n_sampled, mean in rows:
        assert n_sampled == min(n_values, 5000)
        tolerance = (
            0
            if n_sampled == n_values
            else 6 * exact[country].std() / math.sqrt(n_sampled)
        )
        assert mean == pytest.approx(exact[country].mean(), abs=tolerance + 1e-9)


def test_sampling_is_deterministic_per_seed(spark, sample_tables):
    daily = Tables(spark, sample_tables).daily()
    baseline, same_seed_rows, other_seed_rows = (
        collect_sorted_rows(estimates.sampled_rainfall_estimate(daily, 20, seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows
