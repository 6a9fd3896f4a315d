"""Tests for the batch jobs, including recovery from interruption and idempotency."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from isohyet.jobs import archive, exports, summaries
from isohyet.jobs.conversion import convert_archive
from isohyet.jobs.study import run_study
from isohyet.jobs.validation import validate_delivery
from isohyet.operators.observations import summary_by_country_year
from isohyet.plans.sql import report_sql
from isohyet.schema import FEED_SCHEMA, OBSERVATION_COLUMNS
from isohyet.sources import filesystem
from isohyet.sources.stored_table import StoredTable
from isohyet.sources.tables import Tables
from tests.builders import (
    make_df,
    make_feed_message,
    make_observation,
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
    write_lines,
)
from tests.comparison import assert_same_rows, run_sql
from tests.tiny_archive import write_tiny_archive

EXPECTED_METRICS = {
    "stations": 6,
    "stations_in_states": 1,
    "stations_in_countries": 5,
    "active_2001": 1,
    "observations": 13,
    "core_observations": 10,
    "temperature_rows": 3,
    "temperature_years": 2,
    "rainfall_rows": 2,
}


def read_output_lines(output_dir):
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def stop(*_arguments, **_options):
    raise KeyboardInterrupt


def test_restarted_study_rewrites_only_incomplete_outputs(spark, tiny, tmp_path):
    extract_dir = tmp_path / "temperature_extract_NZ"
    rainfall_dir = tmp_path / "rainfall_by_country_year"
    assert (
        dict(collect_sorted_rows(run_study(spark, tiny.root, str(tmp_path), year=2001)))
        == EXPECTED_METRICS
    )
    completed_files = sorted(extract_dir.iterdir())

    # Simulate the partial output that an interrupted write might leave.
    (rainfall_dir / "_SUCCESS").unlink()
    write_lines(rainfall_dir / "part-99999.csv", ["NZ,20"])

    assert (
        dict(collect_sorted_rows(run_study(spark, tiny.root, str(tmp_path), year=2001)))
        == EXPECTED_METRICS
    )
    assert sorted(extract_dir.iterdir()) == completed_files
    assert read_output_lines(rainfall_dir) == ["NZ,2000,20.0", "US,2001,0.0"]
    assert (
        read_output_lines(extract_dir)[0] == "NZT00000001,20000101,TMAX,210.0,,,S,0900"
    )


def test_study_and_conversion_recompute_when_input_changes(spark, tmp_path):
    root = write_tiny_archive(tmp_path / "archive")

    def run_jobs():
        metrics = dict(
            collect_sorted_rows(run_study(spark, root, str(tmp_path / "study")))
        )
        n_converted = (
            convert_archive(spark, root, str(tmp_path / "tables")).daily().count()
        )
        return metrics["observations"], metrics["temperature_rows"], n_converted

    assert run_jobs() == (13, 3, 13)
    write_lines(
        Path(root, "daily", "2002.csv.gz"), ["NZT00000001,20020101,TMAX,1,,,S,"]
    )
    assert run_jobs() == (14, 4, 14)


def test_export_to_existing_directory_requires_overwrite(spark, tiny, tmp_path):
    output_dir = str(tmp_path / "out")
    rainfall = exports.export_rainfall(spark, tiny.root, output_dir)
    assert collect_sorted_rows(rainfall) == [("NZ", 2000, 20.0), ("US", 2001, 0.0)]
    with pytest.raises(FileExistsError):
        exports.export_temperatures(spark, tiny.root, output_dir, "US")
    exports.export_temperatures(spark, tiny.root, output_dir, "US", overwrite=True)
    assert read_output_lines(Path(output_dir)) == [
        "UST00000004,20000301,TMAX,305.0,,,S,0700"
    ]


def test_converted_tables_match_source_files(spark, tiny, tmp_path):
    tables = convert_archive(spark, tiny.root, str(tmp_path))
    for dataset in ("daily", "stations", "inventory", "countries", "states"):
        assert_same_rows(getattr(tables, dataset)(), getattr(tiny, dataset)())


def test_reloading_archive_does_not_duplicate_rows(tiny, tmp_path):
    archive.load_archive(tiny.daily(), str(tmp_path))
    table = archive.load_archive(tiny.daily(), str(tmp_path))
    assert_same_rows(table.read().select(*OBSERVATION_COLUMNS), tiny.daily())
    assert archive.read_year(table, 2001).count() == 5


def test_append_delivery_is_idempotent(spark, tiny, tmp_path, monkeypatch):
    new_rows = [make_observation("NZT00000001", "2000-02-29", "PRCP", 11), (None,) * 8]
    delivery = tiny.daily().union(make_observations_df(spark, new_rows * 2))

    def run_job():
        table = archive.open_or_load_archive(tiny.daily(), str(tmp_path))
        return collect_sorted_rows(archive.append_delivery(table, delivery))

    archive.load_archive(tiny.daily(), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "publish_text", stop)
        run_job()
    assert run_job() == [(None, 0, 1, 1), (2000, 8, 1, 9), (2001, 5, 0, 5)]
    assert run_job() == [(None, 1, 0, 1), (2000, 9, 0, 9), (2001, 5, 0, 5)]


def test_apply_feed_is_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    sources = Tables(spark, awkward_tables)
    table = archive.load_archive(sources.daily(), str(tmp_path))
    is_recent = F.col("sent_at") >= "2018-03-01"
    for predicate in (is_recent, ~is_recent, ~is_recent):
        archive.apply_feed(table, sources.feed().filter(predicate))
    expected = run_sql(report_sql("archive_feed_upsert"), awkward_tables)
    assert_same_rows(table.read().select(*expected.column_names), expected)


def apply_messages(table, *messages):
    archive.apply_feed(table, make_df(table.spark, messages, FEED_SCHEMA))
    return collect_sorted_rows(table.read(), "station_id", "value")


def test_reloading_archive_resets_feed_state(spark, tmp_path):
    date_and_element = ("2017-01-05", "PRCP")
    observations = make_observations_df(
        spark, [make_observation("A", *date_and_element, 5)]
    )
    withdrawal = make_feed_message(1, 9, "A", *date_and_element, None, withdrawn=True)
    assert (
        apply_messages(archive.load_archive(observations, str(tmp_path)), withdrawal)
        == []
    )
    table = archive.load_archive(observations, str(tmp_path))
    assert apply_messages(
        table, make_feed_message(2, 0, "C", *date_and_element, 7)
    ) == [("A", 5), ("C", 7)]
    assert apply_messages(
        table, make_feed_message(3, 0, "A", *date_and_element, 6)
    ) == [("A", 6), ("C", 7)]


def test_unrelated_messages_preserve_row_appended_after_withdrawal(spark, tmp_path):
    date_and_element = ("2017-01-05", "PRCP")
    table = archive.load_archive(
        make_observations_df(spark, [make_observation("A", *date_and_element, 5)]),
        str(tmp_path),
    )
    apply_messages(
        table, make_feed_message(1, 0, "A", *date_and_element, None, withdrawn=True)
    )
    archive.append_delivery(
        table,
        make_observations_df(spark, [make_observation("A", *date_and_element, 6)]),
    )
    apply_messages(table, make_feed_message(2, 1, "B", "2016-01-05", "PRCP", 1))
    assert apply_messages(
        table, make_feed_message(3, 2, "C", *date_and_element, 2)
    ) == [("A", 6), ("B", 1), ("C", 2)]


def test_update_rewrites_under_one_percent_of_rows_and_insert_rewrites_none(
    spark, tmp_path
):
    rows = make_daily_series("A", "2015-01-01", "PRCP", range(730))
    table = archive.load_archive(
        make_observations_df(spark, rows), str(tmp_path), buckets=12
    )

    def apply_and_count_rewritten_rows(message):
        original_files = set(table.read().inputFiles())
        apply_messages(table, message)
        return sum(
            spark.read.parquet(p).count()
            for p in original_files - set(table.read().inputFiles())
        )

    assert (
        apply_and_count_rewritten_rows(
            make_feed_message(1, 0, "B", "2016-03-01", "PRCP", 1)
        )
        == 0
    )
    assert (
        0
        < apply_and_count_rewritten_rows(
            make_feed_message(2, 0, "A", "2016-04-01", "PRCP", 1)
        )
        < len(rows) / 100
    )


def test_consecutive_incremental_refreshes_match_full_recomputation(spark, tmp_path):
    rainfall = make_observations_df(
        spark, make_daily_series("NZA", "2017-01-01", "PRCP", [10, 20])
    )
    summary = summaries.store_rainfall_summary(rainfall, str(tmp_path))
    for feed_id, hours, day, value in [(1, 5, 1, 100), (2, 5, 2, 200), (3, 0, 1, 999)]:
        feed = [
            make_feed_message(feed_id, hours, "NZA", f"2017-01-0{day}", "PRCP", value)
        ]
        summaries.refresh_rainfall_summary(
            summary, rainfall, make_df(spark, feed, FEED_SCHEMA)
        )
    assert collect_sorted_rows(summary.read()) == [("NZ", 2017, 2, 150.0, True)]


def test_feed_job_interrupted_between_commits_recovers_on_rerun(
    spark, tiny, tmp_path, monkeypatch
):
    withdrawal = make_feed_message(
        1, 0, "NZT00000001", "2000-02-29", "PRCP", None, withdrawn=True
    )

    def run_job():
        table = archive.open_or_load_archive(tiny.daily(), str(tmp_path))
        archive.apply_feed(table, make_df(spark, [withdrawal], FEED_SCHEMA))
        return table.read().count()

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "upsert", stop)
        run_job()
    assert run_job() == 13 - 3


def test_refresh_deletes_empty_groups_and_preserves_unaffected_partitions(
    spark, tiny, tmp_path
):
    summary = summaries.store_rainfall_summary(tiny.daily(), str(tmp_path / "summary"))
    original_files = summary.read([2000]).inputFiles()
    messages = [
        make_feed_message(
            1, 0, "UST00000004", "2001-01-05", "PRCP", None, withdrawn=True
        ),
        make_feed_message(
            2, 0, "UST00000004", "2001-01-06", "PRCP", None, withdrawn=True
        ),
        make_feed_message(4, 1, "NZT00000001", "2001-01-06", "PRCP", 70),
        make_feed_message(3, 2, "NZT00000001", "2001-01-06", "PRCP", 7),
        make_feed_message(5, 2, "NZT00000001", "2000-01-01", "TMAX", 1),
    ]
    feed = make_df(spark, messages, FEED_SCHEMA)
    summaries.refresh_rainfall_summary(summary, tiny.daily(), feed)
    assert collect_sorted_rows(summary.read()) == [
        ("NZ", 2000, 3, 20.0, False),
        ("NZ", 2001, 1, 7.0, True),
    ]
    assert summary.read([2000]).inputFiles() == original_files

    updated_table = archive.load_archive(tiny.daily(), str(tmp_path / "archive"))
    archive.apply_feed(updated_table, feed)
    summaries.refresh_rainfall_summary(summary, updated_table.read(), feed)
    recomputed = summary_by_country_year(
        updated_table.read().select(*OBSERVATION_COLUMNS)
    )
    assert_same_rows(summary.read().drop("touched"), recomputed)


def test_accepted_quarantined_and_blank_counts_reconcile_with_input(
    spark, awkward_tables, tmp_path
):
    lines = Tables(spark, awkward_tables).daily_lines()
    accepted, quarantined = validate_delivery(lines, str(tmp_path))
    n_blank = lines.filter("trim(line) = ''").count()
    assert accepted.count() + quarantined.count() + n_blank == lines.count()
    assert (
        accepted.dropna(subset=OBSERVATION_COLUMNS[:4]).count() == accepted.count() > 0
    )
