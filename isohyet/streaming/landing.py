"""Streaming jobs that append each message to a table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.functions.dates import utc_month
from isohyet.functions.readings import (
    is_measurement_of,
    is_unflagged,
    obs_month,
    signed_severity,
)
from isohyet.joins import lookup_join
from isohyet.operators.rows import with_country_code
from isohyet.schema import CLIMATE_ELEMENTS, READING_KEY
from isohyet.sources.stored_table import StoredTable
from isohyet.streaming.runner import FeedTable, start_table_stream
from isohyet.workspace import materialize, materialized_briefly

_RECORD_KEY = ["station_id", "element", "obs_month"]


def start_ingest(
    feed: DataFrame, stations: DataFrame, output_dir: str, interval: str | None = None
) -> FeedTable:
    """Ingest deduplicated messages, adding a country code and a ``listed`` flag for known stations.

    The lookup uses a snapshot of ``stations`` taken when the stream starts.
    """
    listed_stations = materialize(
        stations.select("station_id", F.lit(True).alias("listed")).distinct()
    )
    messages = with_country_code(feed.dropDuplicates(["feed_id"])).withColumn(
        "sent_month", utc_month("sent_at")
    )

    def write_batch(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
        enriched = lookup_join(batch, listed_stations, "station_id")
        table.append(enriched.fillna({"listed": False}), batch_id)

    return start_table_stream(
        messages,
        output_dir,
        write_batch,
        schema=messages.withColumn("listed", F.lit(True)).schema,
        partition_by="sent_month",
        hidden=["sent_month"],
        interval=interval,
    )


def start_record_alerts(
    feed: DataFrame,
    observations: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> FeedTable:
    """Emit an alert for each message that breaks its station's record for the calendar month.

    Records come only from ``observations``, and later messages never retract an alert. Alerts are
    rare, so they are deduplicated against the stored table and the stream stays stateless.
    """
    is_valid = is_measurement_of(CLIMATE_ELEMENTS) & is_unflagged()
    monthly_extremes = materialize(
        observations.filter(is_valid)
        .groupBy("station_id", "element", obs_month())
        .agg(
            signed_severity(F.max(signed_severity(F.col("value")))).alias(
                "record_value"
            )
        )
    )
    readings = feed.filter(is_valid & ~F.col("withdrawn")).select(
        "feed_id", *READING_KEY, "value", utc_month("sent_at").alias("sent_month")
    )

    def write_batch(table: StoredTable, batch: DataFrame, _: int) -> None:
        with_extremes = batch.select("*", obs_month()).join(
            monthly_extremes, _RECORD_KEY
        )
        alerts = with_extremes.filter(
            signed_severity(F.col("value")) > signed_severity(F.col("record_value"))
        )
        with materialized_briefly(
            alerts.drop("obs_month").distinct(), table.spark
        ) as distinct_alerts:
            table.append_missing(distinct_alerts, ["feed_id"])

    return start_table_stream(
        readings,
        output_dir,
        write_batch,
        schema=readings.withColumn("record_value", F.col("value")).schema,
        partition_by="sent_month",
        hidden=["sent_month"],
        interval=interval,
    )
