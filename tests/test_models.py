"""Tests that evaluate models on holdout data and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from isohyet.models import clusters, flags, geography, rain
from isohyet.plans import estimates as reports
from isohyet.plans.sql import prepend_shared_ctes
from isohyet.sources.tables import Tables
from tests.builders import (
    make_df,
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
)
from tests.comparison import assert_same_rows, run_sql

MONTHLY_MEANS_SQL = """
    SELECT station_id, obs_year, obs_month, mean_value AS actual
    FROM monthly_means JOIN sites USING (station_id)
    WHERE element = 'TMAX' AND n_days >= 20 AND obs_year {} 2016
"""
WET_DAYS_SQL_TEMPLATE = """
    SELECT station_id, today.obs_date, today.value >= 10 AS wet, eve.value >= 10 AS wet_before
    FROM day_values today JOIN day_values eve USING (station_id, element)
    WHERE element = 'PRCP' AND eve.obs_date + 1 = today.obs_date AND year(today.obs_date) {} 2016
"""
HOLDOUT_WET_DAYS_SQL = (
    f"SELECT * EXCLUDE wet_before FROM ({WET_DAYS_SQL_TEMPLATE.format('>=')})"
)
READINGS_SQL = """
    SELECT station_id, obs_date, element, count(quality_flag) > 0 AS flagged
    FROM measured WHERE element IN ('TMAX', 'TMIN') AND year(obs_date) >= 2016 GROUP BY ALL
"""
CLIMATOLOGY_SQL = """
    SELECT station_id, month(obs_date)::INT AS obs_month,
           avg(value) FILTER (element = 'TMAX') AS mean_tmax,
           avg(value) FILTER (element = 'TMIN') AS mean_tmin,
           avg(value) FILTER (element = 'PRCP') AS mean_prcp
    FROM day_values GROUP BY ALL
    HAVING least(countif(element = 'TMAX'), countif(element = 'TMIN'),
                 countif(element = 'PRCP')) >= 20
"""
HOLDOUT_PREDICATE = "obs_date >= DATE '2016-01-01'"


def query(statement, tables_dir):
    return run_sql(prepend_shared_ctes(statement), tables_dir)


@pytest.mark.parametrize(
    ("report", "examples", "least", "greatest"),
    [
        (
            reports.temperature_geography_model,
            MONTHLY_MEANS_SQL.format(">="),
            -1e9,
            1e9,
        ),
        (reports.rain_tomorrow_model, HOLDOUT_WET_DAYS_SQL, 0, 1),
        (reports.quality_flag_model, READINGS_SQL, 0, 1),
        (reports.climate_types, CLIMATOLOGY_SQL, 0, 5),
    ],
    ids=["geography", "rain", "flags", "climates"],
)
def test_every_example_has_prediction_in_range(
    spark, awkward_tables, report, examples, least, greatest
):
    result = report(spark, awkward_tables).toArrow()
    prediction_column = result.column_names[-1]
    assert_same_rows(
        result.drop_columns(prediction_column), query(examples, awkward_tables)
    )
    assert all(
        least <= value <= greatest for value in result[prediction_column].to_pylist()
    )


def test_geography_model_explains_most_temperature_variance(spark, sample_tables):
    result = (
        reports.temperature_geography_model(spark, sample_tables).toArrow().to_pandas()
    )
    training_mean = (
        query(MONTHLY_MEANS_SQL.format("<"), sample_tables).to_pandas().actual.mean()
    )
    residual_norm = np.linalg.norm(result.predicted - result.actual)
    assert residual_norm <= 0.7 * np.linalg.norm(training_mean - result.actual)


def test_rain_model_brier_score_is_comparable_to_previous_day_baseline(
    spark, sample_tables
):
    result = reports.rain_tomorrow_model(spark, sample_tables).toArrow().to_pandas()
    wet_probabilities = (
        query(WET_DAYS_SQL_TEMPLATE.format("<"), sample_tables)
        .to_pandas()
        .groupby("wet_before")
        .wet.mean()
    )
    holdout = query(WET_DAYS_SQL_TEMPLATE.format(">="), sample_tables).to_pandas()
    baseline_brier_score = (
        (holdout.wet_before.map(wet_probabilities) - holdout.wet) ** 2
    ).mean()
    assert (
        (result.probability - result.wet) ** 2
    ).mean() <= 1.03 * baseline_brier_score


def test_quality_flag_model_meets_minimum_roc_auc(spark, sample_tables):
    result = reports.quality_flag_model(spark, sample_tables).toArrow().to_pandas()
    n_flagged = result.flagged.sum()
    n_unflagged = (~result.flagged).sum()
    mann_whitney_u = (
        result.score.rank()[result.flagged].sum() - n_flagged * (n_flagged + 1) / 2
    )
    assert mann_whitney_u / (n_flagged * n_unflagged) >= 0.75


def test_climate_clusters_are_compact_and_converged(spark, sample_tables):
    result = reports.climate_types(spark, sample_tables).toArrow().to_pandas()
    features = result[clusters.MEASURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.climate_type).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == result.climate_type).mean() >= 0.95
    assert (
        squared_distances[result.index, result.climate_type].sum()
        <= 0.35 * (scaled**2).sum().sum()
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    climates = make_df(
        spark,
        [(300.0, 0.1, 0.1), (-50.0, 0.1, 0.1), (-50.0, 0.1, 0.1)],
        "mean_tmax double, mean_tmin double, mean_prcp double",
    )
    clustered = clusters.cluster_climates(climates, 6)
    assert collect_sorted_rows(clustered, "mean_tmax", "climate_type") == [
        (-50, 0),
        (-50, 0),
        (300, 1),
    ]


def test_holdout_temperatures_do_not_leak_into_geography_model(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    perturbed = tables.daily().withColumn(
        "value", F.expr(f"if({HOLDOUT_PREDICATE}, value + 500, value)")
    )
    baseline_result, perturbed_result = (
        geography.temperature_geography_model(daily, tables.stations(), 2016).drop(
            "actual"
        )
        for daily in (tables.daily(), perturbed)
    )
    predictions = (
        [row[-1] for row in collect_sorted_rows(result)]
        for result in (baseline_result, perturbed_result)
    )
    assert np.allclose(*predictions, atol=0.01)


def test_holdout_flags_do_not_leak_into_quality_flag_model(spark, awkward_tables):
    daily = Tables(spark, awkward_tables).daily()
    masked = daily.withColumn(
        "quality_flag", F.expr(f"if({HOLDOUT_PREDICATE}, NULL, quality_flag)")
    )
    assert_same_rows(
        *(flags.quality_flag_model(df, 2016).drop("flagged") for df in (daily, masked))
    )


def test_rain_features_use_earlier_days_only(spark):
    def get_day_4_features(*amounts):
        observations = make_observations_df(
            spark, make_daily_series("A", "2016-01-01", "PRCP", amounts)
        )
        return collect_sorted_rows(
            rain.build_rain_features(observations).where("day(obs_date) = 4"),
            *rain.FEATURES,
        )

    assert (
        get_day_4_features(0, 30, 5, 0, 0)
        == get_day_4_features(0, 30, 5, 99, 99)
        != get_day_4_features(0, 30, 50, 0, 0)
    )


@pytest.mark.parametrize(
    ("start", "expected"), [("2016-01-01", []), ("2015-12-29", [(0.0,)] * 2)]
)
def test_rain_model_handles_empty_or_all_dry_training_set(spark, start, expected):
    dry_days = make_observations_df(
        spark, make_daily_series("A", start, "PRCP", [0] * 5)
    )
    assert (
        collect_sorted_rows(rain.predict_next_day_rain(dry_days, 2016), "probability")
        == expected
    )
