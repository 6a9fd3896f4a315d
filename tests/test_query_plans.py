"""Test the physical plan properties that keep jobs fast at scale."""

import re

import pytest
from pyspark.sql import functions as F

from isohyet.operators.stations import stations_with_observations
from isohyet.plans.catalog import get_all_reports
from isohyet.plans.sql import report_sql
from isohyet.sources.tables import Tables
from tests.cluster_like import NO_BROADCAST_CONF, SMALL_PARTITIONS_CONF
from tests.comparison import assert_same_rows, run_sql

REPORTS = get_all_reports()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("network_members", 0),
        ("network_summary", 1),
        ("station_year_completeness", 1),
        ("core_element_counts", 2),
        ("mean_by_country_year", 2),
        ("dry_spells", 2),
        ("heat_waves", 2),
        ("record_breaking_days", 2),
        ("wettest_five_days", 2),
        ("monthly_normals", 3),
        ("temperature_years_covered", 3),
    ],
)
def test_plan_has_single_scan_and_expected_shuffles(
    spark, sample_tables, plan_of, name, n_shuffles
):
    plan = plan_of(REPORTS[name](spark, sample_tables))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == n_shuffles
    assert "Python" not in plan


def test_predicate_pushdown_and_column_pruning(spark, sample_tables, plan_of):
    temperature_plan = plan_of(
        REPORTS["temperature_years_covered"](spark, sample_tables), "formatted"
    )
    assert "StringStartsWith(station_id,NZ)" in temperature_plan
    assert "In(element, [TMAX,TMIN])" in temperature_plan
    dry_spells_plan = plan_of(REPORTS["dry_spells"](spark, sample_tables), "formatted")
    assert "EqualTo(element,PRCP)" in dry_spells_plan
    assert "IsNull(quality_flag)" in dry_spells_plan
    assert "source_flag" not in dry_spells_plan


@pytest.mark.parametrize(
    "name",
    [
        "closest_pair_per_country",
        "nearest_reference_station",
        "neighbour_correlation",
        "station_enrichment",
    ],
)
def test_no_cartesian_or_nested_loop_joins_with_broadcast_disabled(
    spark, awkward_tables, settings, plan_of, name
):
    with settings(NO_BROADCAST_CONF):
        result_df = REPORTS[name](spark, awkward_tables)
        assert not re.search("CartesianProduct|NestedLoop", plan_of(result_df))
        assert_same_rows(result_df, run_sql(report_sql(name), awkward_tables))


@pytest.mark.parametrize("name", ["country_distance_matrix", "distinct_pair_distances"])
def test_distance_matrices_match_sql_with_broadcast_disabled(
    spark, awkward_tables, settings, name
):
    with settings(NO_BROADCAST_CONF):
        result_df = REPORTS[name](spark, awkward_tables)
        assert_same_rows(result_df, run_sql(report_sql(name), awkward_tables))


def test_skewed_station_key_triggers_skew_join(spark, sample_tables, settings, plan_of):
    tables = Tables(spark, sample_tables)
    skewed_station_id = F.when(F.day("obs_date") <= 20, "NZA00000000").otherwise(
        F.col("station_id")
    )
    daily_df = (
        tables.daily()
        .withColumn("station_id", skewed_station_id)
        .repartition(8, "obs_date")
    )
    with settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        joined_df = stations_with_observations(
            tables.stations(), tables.inventory(), daily_df
        )
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)
