"""Full loads, incremental appends and feed upserts for the archive table.

The table is partitioned by month and by a hash bucket of station and date, which also mitigates
skew from high-volume stations. A change reads only the affected partitions, and rewrites only
those in which it updates or deletes a row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import year_month
from isohyet.jobs.history import MessageHistory
from isohyet.operators.rows import deduplicate, with_country_code, with_year
from isohyet.schema import OBSERVATION_COLUMNS, READING_KEY
from isohyet.sizing import bounded_tasks, is_large
from isohyet.sources.layouts import month_bucket_partition_expr, get_partition_month
from isohyet.sources.stored_table import StoredTable, is_clustered
from isohyet.workspace import ScratchSpace

# ``feed_id`` identifies a row's source message, and is null for rows loaded from files.
ARCHIVE_COLUMNS = (*OBSERVATION_COLUMNS, "obs_year", "country_code", "feed_id")

# Roughly 100 MB of Parquet.
ROWS_PER_PARTITION = 30_000_000
MIN_BUCKETS = 2


def load_archive(
    observations: DataFrame, table_dir: str, buckets: int | None = None
) -> StoredTable:
    """Overwrite the archive with the observations. Reloading is idempotent.

    Also clears the feed message history. The observations are counted first to size the tasks
    and, unless ``buckets`` is set, to choose the number of partitions per month. Large inputs
    already roughly clustered by date, such as yearly files, are written without a shuffle.
    """
    counts = observations.groupBy(year_month("obs_date")).count()
    n_rows, max_month_rows = (
        n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
    )
    buckets = buckets or max(MIN_BUCKETS, max_month_rows // ROWS_PER_PARTITION + 1)
    archive = StoredTable(observations.sparkSession, table_dir)
    partition_expr = month_bucket_partition_expr(
        "obs_date", "station_id, obs_date", buckets
    )
    with bounded_tasks(archive.spark, n_rows):
        clustered = is_large(n_rows) and is_clustered(observations, partition_expr)
        archive.replace(_to_archive_rows(observations), partition_expr, clustered)
    MessageHistory(archive).forget()
    return archive


def open_or_load_archive(observations: DataFrame, table_dir: str) -> StoredTable:
    """Return the existing archive as is, or create it from ``observations`` if there is none."""
    archive = StoredTable(observations.sparkSession, table_dir)
    return archive if archive.exists else load_archive(observations, table_dir)


def read_year(archive: StoredTable, year: int) -> DataFrame:
    """Read one year of observations, pruning all other partitions."""
    return archive.read(
        {
            part
            for part in archive.partitions
            if get_partition_month(part) // 100 == year
        }
    )


def append_delivery(archive: StoredTable, delivery: DataFrame) -> DataFrame:
    """Deduplicate a delivery and append rows not already stored, comparing all eight columns.

    Returns the table's ``n_before``, ``n_added`` and ``n_after`` row counts per year.
    """
    before_df = archive.read()
    with bounded_tasks(archive.spark, delivery.count()), ScratchSpace() as scratch:
        incoming_df = scratch.hold(_to_archive_rows(deduplicate(delivery)))
        archive.append_missing(incoming_df, OBSERVATION_COLUMNS)
    snapshots_df = before_df.select("obs_year", F.lit(False).alias("after")).union(
        archive.read().select("obs_year", F.lit(True))
    )
    n_before = F.count_if(~F.col("after"))
    n_after = F.count_if("after")
    return snapshots_df.groupBy("obs_year").agg(
        n_before.alias("n_before"),
        (n_after - n_before).alias("n_added"),
        n_after.alias("n_after"),
    )


def apply_feed(archive: StoredTable, feed: DataFrame) -> None:
    """Upsert the latest message for each reading, or delete the reading if it is withdrawn.

    All rows for the reading keys in ``feed`` are replaced or deleted; other rows are unchanged.
    The operation is idempotent and independent of message order, even across calls.
    """
    history = MessageHistory(archive)
    with bounded_tasks(archive.spark, feed.count()), ScratchSpace() as scratch:
        latest_messages = scratch.hold(history.deciding(feed))
        history.record(latest_messages)
        changes = latest_messages.transform(with_year).transform(with_country_code)
        archive.upsert(changes, READING_KEY, keep=~F.col("withdrawn"))


def _to_archive_rows(observations: DataFrame) -> DataFrame:
    enriched_df = observations.transform(with_year).transform(with_country_code)
    return enriched_df.withColumn("feed_id", F.lit(None).cast("long")).select(
        *ARCHIVE_COLUMNS
    )
