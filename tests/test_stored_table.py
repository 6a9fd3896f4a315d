"""Test StoredTable reads and atomic writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from isohyet.sources import filesystem
from isohyet.sources.stored_table import StoredTable
from tests.builders import make_df, collect_sorted_rows

SCHEMA = "year int, name string, n int"
ROWS = [(None, "a", 0), (2000, None, 1), (2000, "b", 2), (2001, "c", 3)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"))
    stored_table.replace(make_df(spark, ROWS, SCHEMA), "year")
    return stored_table


def reopen_table(table):
    return StoredTable(table.spark, table.path)


def test_read_prunes_partitions(table):
    assert collect_sorted_rows(reopen_table(table).read()) == ROWS
    assert collect_sorted_rows(table.read([None, 2001, 1999])) == [ROWS[0], ROWS[3]]
    assert all("year=2001" in path for path in table.read([2001]).inputFiles())


def test_upsert_rewrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    unaffected_files = table.read([None]).inputFiles()
    changes_df = make_df(
        spark, [(2000, None, 9), (2001, "c", -1), (2002, "d", 4)], SCHEMA
    )
    table.upsert(changes_df, ["year", "name"], keep=F.col("n") >= 0)
    assert collect_sorted_rows(reopen_table(table).read()) == [
        ROWS[0],
        (2000, None, 9),
        ROWS[2],
        (2002, "d", 4),
    ]
    assert table.read([None]).inputFiles() == unaffected_files
    assert collect_sorted_rows(snapshot_df) == ROWS
    unused_folder_names = sorted(Path(folder).name for folder in table.unused_folders())
    assert unused_folder_names == ["year=2000", "year=2001"]


def test_insert_only_upsert_preserves_existing_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, [(2000, "z", 5)], SCHEMA), ["year", "name"])
    assert collect_sorted_rows(table.read()) == [*ROWS[:3], (2000, "z", 5), ROWS[3]]
    assert files_before < set(table.read().inputFiles())


def test_only_missing_keys_are_appended(spark, table):
    table.append_missing(
        make_df(spark, [(2000, None, 7), (None, "e", 8)], SCHEMA), ["year", "name"]
    )
    assert collect_sorted_rows(table.read()) == [ROWS[0], (None, "e", 8), *ROWS[1:]]


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(filesystem, "rename", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.replace_partitions(make_df(spark, [(2000, "x", 0)], SCHEMA), [2000, 2001])
    assert collect_sorted_rows(reopen_table(table).read()) == ROWS


def test_conflicting_concurrent_write_is_rejected(spark, table):
    concurrent_writer = reopen_table(table)
    table.append(make_df(spark, [(2002, "d", 4)], SCHEMA))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(make_df(spark, [(2003, "e", 5)], SCHEMA))
    assert collect_sorted_rows(reopen_table(table).read()) == [*ROWS, (2002, "d", 4)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
