"""Tests for merging a delivery that is too large to broadcast."""

from isohyet.jobs import archive
from isohyet.sources import stored_table
from tests.builders import make_observations_df, collect_sorted_rows, make_daily_series


def test_large_delivery_merges_into_archive_with_one_join(
    spark, tmp_path, monkeypatch, small_tasks, written_plans
):
    monkeypatch.setattr(stored_table, "MAX_BROADCAST_KEYS", 10)
    rows = [
        row
        for n in range(30)
        for row in make_daily_series(f"S{n}", "2015-01-01", "PRCP", range(20))
    ]
    archive_table = archive.load_archive(
        make_observations_df(spark, rows[:500] + rows[:5]), str(tmp_path)
    )
    delivery = make_observations_df(spark, [*rows, *rows, (None,) * 8])
    counts = archive.append_delivery(archive_table, delivery)
    assert collect_sorted_rows(counts) == [(None, 0, 1, 1), (2015, 505, 100, 605)]
    assert written_plans[-1].count("Join") == 1
