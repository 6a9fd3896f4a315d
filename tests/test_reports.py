"""Test every exact report against its reference SQL on typical, edge-case and empty tables."""

import pytest

from isohyet.plans.catalog import get_all_reports
from isohyet.plans.sql import report_sql, list_sql_reports
from tests.comparison import assert_same_rows, run_sql

REPORTS = get_all_reports()


@pytest.mark.parametrize("name", list_sql_reports())
def test_report_matches_reference_sql(spark, any_tables, name):
    assert_same_rows(
        REPORTS[name](spark, any_tables), run_sql(report_sql(name), any_tables)
    )


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - set(list_sql_reports())))
def test_reports_without_sql_return_no_rows_for_empty_tables(spark, empty_tables, name):
    assert REPORTS[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "name", ["stream_feed_delay_windows", "daily_lines_validation"]
)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, settings, awkward_tables, name
):
    with settings(
        {"spark.sql.session.timeZone": "Pacific/Apia", "spark.sql.ansi.enabled": False}
    ):
        actual = REPORTS[name](spark, awkward_tables).toArrow()
    assert_same_rows(actual, run_sql(report_sql(name), awkward_tables))


@pytest.mark.parametrize("n_tasks", ["1", "13"])
@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations",
        "station_site_groups",
        "neighbour_temperature_check",
        "heat_waves",
    ],
)
def test_results_are_independent_of_shuffle_partition_count(
    spark, settings, awkward_tables, name, n_tasks
):
    with settings(
        {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": n_tasks}
    ):
        actual = REPORTS[name](spark, awkward_tables).toArrow()
    assert_same_rows(actual, run_sql(report_sql(name), awkward_tables))
