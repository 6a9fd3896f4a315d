"""Streaming jobs that keep weather tables up to date.

Each is a streaming aggregation, so high-volume stations are partially aggregated before the
shuffle, and only the rows changed by a micro-batch are upserted into the stored table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import element_in, is_finite
from isohyet.operators.corrections import has_reading_key
from isohyet.operators.observations import summary_by_country_year
from isohyet.schema import OBSERVATION_COLUMNS, TEMPERATURE_ELEMENTS
from isohyet.sources.layouts import bucket_partition_expr, month_bucket_partition_expr
from isohyet.streaming.runner import (
    STATION_BUCKETS,
    FeedTable,
    start_table_stream,
    make_upsert_writer,
)


def start_rainfall_summary(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> FeedTable:
    """Maintain the mean of the distinct precipitation observations by country and year.

    Withdrawals are skipped. Neither withdrawals nor corrections retract an earlier observation.
    """
    # The state store compares keys byte by byte, so normalize -0.0 and NaN bit patterns first.
    normalized_value = F.nanvl(F.col("value") + 0.0, F.lit(float("nan")))
    observations = feed.filter(~F.col("withdrawn")).select(*OBSERVATION_COLUMNS)
    return start_table_stream(
        summary_by_country_year(
            observations.withColumn("value", normalized_value), "PRCP"
        ),
        output_dir,
        make_upsert_writer("country_code", "obs_year"),
        partition_by="obs_year",
        interval=interval,
    )


def start_latest_readings(
    feed: DataFrame,
    output_dir: str,
    interval: str | None = None,
    buckets: int = STATION_BUCKETS,
) -> FeedTable:
    """Maintain the latest message for the most recent date of each station and element.

    If that message is a withdrawal, the value is null, with no fallback to an earlier reading. The
    table is partitioned into ``buckets`` by station, and a batch writes only the affected buckets.
    """
    value = F.when(~F.col("withdrawn"), F.col("value")).alias("value")
    latest = (
        feed.filter(has_reading_key())
        .groupBy("station_id", "element")
        .agg(
            F.max(F.struct("obs_date", "sent_at", "feed_id", "withdrawn", value)).alias(
                "latest"
            )
        )
        .select("station_id", "element", "latest.*")
        .select("station_id", "element", "obs_date", "value", "withdrawn", "feed_id")
    )
    return start_table_stream(
        latest,
        output_dir,
        make_upsert_writer("station_id", "element"),
        partition_by=bucket_partition_expr("station_id", buckets),
        interval=interval,
    )


def start_temperature_range(
    feed: DataFrame, output_dir: str, interval: str | None = None, buckets: int = 2
) -> FeedTable:
    """Maintain each station's daily temperature range from the day's latest TMAX and TMIN.

    A day has a row as long as both values are finite and not withdrawn, however far apart they were
    sent. Each month is partitioned into ``buckets`` by station; a new day is appended, and a
    correction rewrites one bucket.
    """

    def latest_value(element: str) -> Column:
        valid_value = F.when(~F.col("withdrawn") & is_finite(), F.col("value")).alias(
            "value"
        )
        message = F.when(
            F.col("element") == element, F.struct("sent_at", "feed_id", valid_value)
        )
        return F.max(message).value.alias(element.lower())

    daily_ranges = (
        feed.filter(has_reading_key() & element_in(TEMPERATURE_ELEMENTS))
        .groupBy("station_id", "obs_date")
        .agg(*map(latest_value, TEMPERATURE_ELEMENTS))
        .withColumn("temperature_range", F.col("tmax") - F.col("tmin"))
    )
    return start_table_stream(
        daily_ranges,
        output_dir,
        make_upsert_writer(
            "station_id", "obs_date", keep=F.col("temperature_range").isNotNull()
        ),
        partition_by=month_bucket_partition_expr("obs_date", "station_id", buckets),
        interval=interval,
    )
