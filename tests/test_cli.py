"""End-to-end CLI tests, from raw text files to saved results."""

import pytest

from isohyet.cli import main
from isohyet.schema import FEED_SCHEMA
from isohyet.sources.stored_table import StoredTable
from tests.builders import (
    make_arrow_table,
    make_feed_message,
    collect_sorted_rows,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_reports_are_listed_with_descriptions(run):
    assert "dry_spellsEachstation'slongest" in run("reports")


def test_commands_on_text_files(run, tiny, tmp_path):
    assert "|observations|13|" in run("study", tiny.root, tmp_path / "study")
    assert "|NZ|2000|20.0|" in run("export-rainfall", tiny.root, tmp_path / "rain")
    assert "|305.0|" in run(
        "export-temperatures", tiny.root, tmp_path / "heat", "--country", "US"
    )
    assert "|states|total|20|" in run("sizes", tiny.root)
    assert "|value|1|" in run("validate", tiny.root, tmp_path / "checked")


def test_reports_on_converted_tables(run, tiny, tmp_path):
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "out"
    run("convert", tiny.root, tables_dir)
    assert "|west|3|" in run("report", "stations_by_hemisphere", tables_dir)
    run(
        "report",
        "network_summary",
        tables_dir,
        "--output",
        output_dir,
        "--format",
        "csv",
    )
    assert (
        next(output_dir.glob("part-*")).read_text().splitlines()[1] == "6,2,1,1,4,4,1,0"
    )


def test_archive_maintenance_commands(spark, run, tiny, tmp_path):
    archive_dir = tmp_path / "stored"
    correction = [make_feed_message(1, 0, "QQT00000009", "2001-01-06", "SNOW", 26)]
    write_parquet(
        tmp_path / "daily_feed.parquet", make_arrow_table(correction, FEED_SCHEMA)
    )
    run("load", tiny.root, archive_dir)
    assert "|2000|8|0|8|" in run("append", tiny.root, archive_dir)
    run("apply-feed", tmp_path, archive_dir)
    snow = StoredTable(spark, str(archive_dir)).read().filter("element = 'SNOW'")
    assert collect_sorted_rows(snow, "value", "feed_id") == [(26.0, 1)]
    assert "|26.0|" in run("follow", "latest-readings", tmp_path, tmp_path / "latest")
