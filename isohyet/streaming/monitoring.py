"""Streaming monitors for feed health: delivery delay and station reporting gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.dates import SECONDS_PER_DAY, utc_date, utc_month, year_month
from isohyet.functions.readings import country_code
from isohyet.sources.layouts import (
    bucket_of,
    month_bucket_partition_expr,
    get_partition_month,
)
from isohyet.sources.stored_table import StoredTable
from isohyet.streaming.runner import (
    STATION_BUCKETS,
    FeedTable,
    start_table_stream,
    make_upsert_writer,
)


def start_delay_monitor(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    late_after_days: int = 7,
) -> FeedTable:
    """Count messages, withdrawals and late readings per country and UTC send date."""
    delay_days = F.datediff("sent_date", "obs_date")
    daily_stats = (
        feed.select("feed_id", "sent_at", "withdrawn", "obs_date", country_code())
        .dropDuplicates(["feed_id"])
        .withColumn("sent_date", utc_date("sent_at"))
        .groupBy("sent_date", "country_code")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("withdrawn").alias("n_withdrawn"),
            F.count_if(delay_days > late_after_days).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    return start_table_stream(
        daily_stats.withColumn("sent_month", year_month("sent_date")),
        output_dir,
        make_upsert_writer("sent_date", "country_code"),
        partition_by="sent_month",
        hidden=["sent_month"],
        interval=interval,
    )


def start_reporting_sessions(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    max_silence: timedelta = timedelta(hours=48),
    buckets: int = STATION_BUCKETS,
) -> FeedTable:
    """Sessionize each station's messages, splitting on gaps longer than ``max_silence``.

    Spark's session windows need a watermark outside complete output mode, and a watermark would
    drop a late message that bridges two sessions. Instead, each batch is pre-aggregated into short
    spans, which are merged with the stored sessions. The table is partitioned by session end month
    and by station, hashed into ``buckets`` buckets. A batch skips buckets that hold none of its
    stations and months that ended more than ``max_silence`` before its oldest message.
    """
    max_gap_micros = max_silence // timedelta(microseconds=1)
    messages = (
        feed.filter(F.col("station_id").isNotNull())
        .select("feed_id", "station_id", "sent_at")
        .dropDuplicates(["feed_id"])
        .select(
            "station_id",
            F.col("sent_at").alias("first_sent"),
            F.col("sent_at").alias("last_sent"),
            F.lit(1).cast("long").alias("n_messages"),
        )
    )

    def merge_batch(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        lookback_start = F.timestamp_micros(
            F.unix_micros(F.min("first_sent")) - max_gap_micros
        )
        first_month = batch.agg(utc_month(lookback_start)).first()[0]
        if first_month is None:
            return
        batch_buckets = set(map(bucket_of, table.partitions_of(batch)))
        recent_partitions = (
            p for p in table.partitions if get_partition_month(p) >= first_month
        )
        affected_partitions = {
            p for p in recent_partitions if bucket_of(p) in batch_buckets
        }
        # Messages in a time bin as wide as the maximum gap always share a session, so even the
        # busiest station contributes only one row per bin to the merge window.
        time_bin = F.floor(F.unix_micros("first_sent") / max_gap_micros)
        spans = _aggregate_spans(batch.withColumn("part", time_bin)).unionByName(
            table.read(affected_partitions)
        )
        table.replace_partitions(
            _merge_spans(spans, max_gap_micros), affected_partitions, batch_id
        )

    end_date_expr = (
        f"date_from_unix_date(int(floor(unix_seconds(last_sent) / {SECONDS_PER_DAY})))"
    )
    return start_table_stream(
        messages,
        output_dir,
        merge_batch,
        partition_by=month_bucket_partition_expr(end_date_expr, "station_id", buckets),
        interval=interval,
    )


def _merge_spans(spans: DataFrame, max_gap_micros: int) -> DataFrame:
    window = Window.partitionBy("station_id").orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("first_sent") - F.unix_micros(previous_end) > max_gap_micros
    )
    flagged_spans = spans.withColumn("breaks", is_new_session)
    return _aggregate_spans(
        flagged_spans.withColumn("part", F.count_if("breaks").over(window))
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per station and ``part``."""
    return (
        spans.groupBy("station_id", "part")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("part")
    )
