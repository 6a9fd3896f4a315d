"""Reports that build or update a stored table and return it."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs import archive, summaries
from isohyet.schema import OBSERVATION_COLUMNS
from isohyet.sources.tables import Tables
from isohyet.workspace import make_scratch_path


def archive_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive, then upsert new and corrected feed readings and delete withdrawn ones."""
    tables = Tables(spark, tables_dir)
    archive_table = archive.open_or_load_archive(
        tables.daily(), make_scratch_path(spark, "archive")
    )
    archive.apply_feed(archive_table, tables.feed())
    return archive_table.read().select(*OBSERVATION_COLUMNS, "feed_id")


def rainfall_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mean rainfall by country and year, then recompute the groups affected by the feed."""
    tables = Tables(spark, tables_dir)
    summary = summaries.store_rainfall_summary(
        tables.daily(), make_scratch_path(spark, "rainfall")
    )
    summaries.refresh_rainfall_summary(summary, tables.daily(), tables.feed())
    return summary.read()


def station_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a wide table with one row per station and day and one column per core element."""
    observations = Tables(spark, tables_dir).daily()
    table = summaries.store_station_days(
        observations, make_scratch_path(spark, "station-days")
    )
    return table.read().drop("obs_year")
