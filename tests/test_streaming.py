"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from isohyet.plans.sql import report_sql
from isohyet.schema import FEED_SCHEMA
from isohyet.sources.stored_table import StoredTable
from isohyet.sources.tables import Tables
from isohyet.streaming import conditions, landing, monitoring
from isohyet.streaming.runner import STATE_STORE_CONF, read_feed
from tests.builders import (
    make_arrow_table,
    make_feed_message,
    collect_sorted_rows,
    write_parquet,
)
from tests.comparison import assert_same_rows, run_sql

STREAMS = {
    "stream_feed_ingest": (landing.start_ingest, [Tables.stations]),
    "stream_record_alerts": (landing.start_record_alerts, [Tables.daily]),
    "stream_rainfall_country_year": (conditions.start_rainfall_summary, []),
    "stream_latest_readings": (conditions.start_latest_readings, []),
    "stream_temperature_range": (conditions.start_temperature_range, []),
    "stream_feed_delay_windows": (monitoring.start_delay_monitor, []),
    "stream_reporting_sessions": (monitoring.start_reporting_sessions, []),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes messages to a new feed file and returns the feed as a stream."""
    folder = tmp_path / "feed"

    def write_batch(messages):
        table = (
            make_arrow_table(messages, FEED_SCHEMA)
            if isinstance(messages, list)
            else messages
        )
        write_parquet(folder / f"{len(list(folder.glob('*')))}.parquet", table)
        return read_feed(spark, str(folder), max_files_per_batch=1)

    return write_batch


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_tables, tmp_path, deliver, monkeypatch, name
):
    tables = Tables(spark, awkward_tables)
    output_path = str(tmp_path / "out")
    start, readers = STREAMS[name]
    lookups = [read(tables) for read in readers]
    messages = pq.read_table(tables.path("daily_feed"))
    original_replace_partitions = StoredTable.replace_partitions

    def commit_and_crash(*args, **kwargs):
        original_replace_partitions(*args, **kwargs)
        raise RuntimeError("crash made up for the test")

    deliver(messages[:600])
    feed_df = deliver(messages[600:1100])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(StoredTable, "replace_partitions", commit_and_crash)
        start(feed_df, *lookups, output_path).finish()

    result_df = start(deliver(messages[1100:]), *lookups, output_path).finish()
    assert_same_rows(result_df, run_sql(report_sql(name), awkward_tables))


@pytest.mark.parametrize(
    "start",
    [
        conditions.start_latest_readings,
        conditions.start_temperature_range,
        monitoring.start_reporting_sessions,
    ],
)
def test_single_station_batch_rewrites_only_one_bucket(tmp_path, deliver, start):
    def run_and_list_folders(messages):
        result_df = start(deliver(messages), str(tmp_path / "out"), buckets=4).finish()
        return {path.rpartition("/")[0] for path in result_df.inputFiles()}

    elements = ("TMAX", "TMIN")
    folders_before = run_and_list_folders(
        [
            make_feed_message(n, 0, f"S{n // 2}", "2018-01-01", elements[n % 2], 5)
            for n in range(80)
        ]
    )
    folders_after = run_and_list_folders(
        [make_feed_message(99, 1, "S7", "2018-01-01", "TMAX", 9)]
    )
    assert (len(folders_before), len(folders_before & folders_after)) == (4, 3)


def test_late_message_merges_two_sessions(tmp_path, deliver):
    def run_and_collect_session_sizes(*hours):
        feed_df = deliver(
            [make_feed_message(hour, hour, "A", None, None, None) for hour in hours]
        )
        sessions_df = monitoring.start_reporting_sessions(
            feed_df, str(tmp_path / "out")
        ).finish()
        return [
            n for _, n in collect_sorted_rows(sessions_df, "first_sent", "n_messages")
        ]

    assert run_and_collect_session_sizes(0, 48, 144) == [2, 1]
    assert run_and_collect_session_sizes(96, 48, 193) == [4, 1]


def test_withdrawal_deletes_range_and_stale_message_does_not_restore_it(
    tmp_path, deliver
):
    def run_and_collect_ranges(*messages):
        stream = conditions.start_temperature_range(
            deliver(list(messages)), str(tmp_path / "out")
        )
        return collect_sorted_rows(stream.finish(), "temperature_range")

    station_day = ("A", "2018-01-01")
    tmax_message = make_feed_message(1, 0, *station_day, "TMAX", 90)
    tmin_message = make_feed_message(2, 900, *station_day, "TMIN", 20)
    assert run_and_collect_ranges(tmax_message, tmin_message) == [(70,)]
    assert (
        run_and_collect_ranges(
            make_feed_message(3, 5, *station_day, "TMAX", 90, withdrawn=True)
        )
        == []
    )
    assert (
        run_and_collect_ranges(make_feed_message(4, 4, *station_day, "TMAX", 95)) == []
    )


def test_running_stream_processes_new_files_and_restores_session_config(
    spark, tmp_path, deliver
):
    feed_df = deliver([make_feed_message(1, 0, "A", "2018-01-02", "SNWD", 30)])
    stream = conditions.start_latest_readings(
        feed_df, str(tmp_path / "out"), interval="1 second"
    )
    try:
        stream.query.processAllAvailable()
        deliver(
            [
                make_feed_message(2, 9, station_id, "2018-01-01", "SNWD", 99)
                for station_id in "AB"
            ]
        )
        stream.query.processAllAvailable()
        assert collect_sorted_rows(stream.read(), "station_id", "value") == [
            ("A", 30.0),
            ("B", 99.0),
        ]
    finally:
        stream.query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
