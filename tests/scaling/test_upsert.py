"""Scaling tests for upserting the change feed into a large archive."""

import pytest

from isohyet.jobs import archive
from isohyet.schema import FEED_SCHEMA
from isohyet.sources import stored_table
from tests.builders import (
    make_df,
    make_feed_message,
    make_observations_df,
    collect_sorted_rows,
    make_daily_series,
)


@pytest.fixture(autouse=True)
def small_files_and_broadcasts(monkeypatch, small_tasks):
    monkeypatch.setattr(stored_table, "LEAST_ROWS_PER_FILE", 10)
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_KEYS", 1)


def test_load_and_rewrite_do_not_shuffle_stored_rows(spark, tmp_path, written_plans):
    rows = [
        row
        for n in range(10)
        for row in make_daily_series(f"S{n}", "2015-01-01", "PRCP", range(59))
    ]
    rows.sort(key=lambda row: row[1])
    table = archive.load_archive(
        make_observations_df(spark, rows), str(tmp_path), buckets=1
    )
    assert "Exchange" not in written_plans[0]

    feed = [
        make_feed_message(1, 0, "S0", "2015-01-01", "PRCP", 99),
        make_feed_message(2, 0, "S9", "2015-02-28", "PRCP", None, withdrawn=True),
        make_feed_message(3, 0, "S0", "2015-03-01", "PRCP", 77),
    ]
    archive.apply_feed(table, make_df(spark, feed, FEED_SCHEMA))
    expected = [(row[0], row[3]) for row in rows[1:-1]] + [("S0", 99), ("S0", 77)]
    assert collect_sorted_rows(table.read(), "station_id", "value") == sorted(expected)
    rewrite_plans = [plan for plan in written_plans if "LeftAnti" in plan]
    assert len(rewrite_plans) == 2
    assert not any("hashpartitioning" in plan for plan in rewrite_plans)
    assert table.version == 2


def test_upsert_updates_partition_when_changes_exceed_broadcast_limit(spark, tmp_path):
    schema = "year int, key int, n int"
    rows = {
        (year, key): 0 for year in (None, 2000, 2001) for key in (None, *range(200))
    }
    changes = {(None, None): 1, (2000, 5): 2, (2000, None): 3, (2001, 999): 4}
    table = stored_table.StoredTable(spark, str(tmp_path))
    table.replace(
        make_df(spark, [(*key, n) for key, n in rows.items()], schema), "year"
    )
    original_files = set(table.read([2001]).inputFiles())
    table.upsert(
        make_df(spark, [(*key, n) for key, n in changes.items()], schema),
        ["year", "key"],
    )
    actual = collect_sorted_rows(table.read())
    assert len(actual) == len(rows | changes)
    assert {(year, key): n for year, key, n in actual} == rows | changes
    assert original_files < set(table.read([2001]).inputFiles())
