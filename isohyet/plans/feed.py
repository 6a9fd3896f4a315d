"""Streaming reports that process all available feed messages and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.sources.tables import Tables
from isohyet.streaming import conditions, landing, monitoring
from isohyet.streaming.runner import read_feed
from isohyet.workspace import make_scratch_path


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest deduplicated messages, adding the country and whether the station is listed."""
    feed = _read_daily_feed(spark, tables_dir)
    stations = Tables(spark, tables_dir).stations()
    return landing.start_ingest(
        feed, stations, make_scratch_path(spark, "messages")
    ).finish()


def stream_record_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return messages that break their station's archived record for the calendar month."""
    feed = _read_daily_feed(spark, tables_dir)
    observations = Tables(spark, tables_dir).daily()
    return landing.start_record_alerts(
        feed, observations, make_scratch_path(spark, "alerts")
    ).finish()


def stream_rainfall_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean precipitation by country and year from the feed."""
    feed = _read_daily_feed(spark, tables_dir)
    return conditions.start_rainfall_summary(
        feed, make_scratch_path(spark, "rainfall")
    ).finish()


def stream_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest reading per station and element."""
    feed = _read_daily_feed(spark, tables_dir)
    return conditions.start_latest_readings(
        feed, make_scratch_path(spark, "latest")
    ).finish()


def stream_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each station's daily temperature range, applying corrections and withdrawals."""
    feed = _read_daily_feed(spark, tables_dir)
    return conditions.start_temperature_range(
        feed, make_scratch_path(spark, "ranges")
    ).finish()


def stream_feed_delay_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate messages, withdrawals and delays by country and send date."""
    feed = _read_daily_feed(spark, tables_dir)
    return monitoring.start_delay_monitor(
        feed, make_scratch_path(spark, "delays")
    ).finish()


def stream_reporting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each station's messages. Gaps between sessions indicate outages."""
    feed = _read_daily_feed(spark, tables_dir)
    return monitoring.start_reporting_sessions(
        feed, make_scratch_path(spark, "sessions")
    ).finish()


def _read_daily_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, Tables(spark, tables_dir).path("daily_feed"))
