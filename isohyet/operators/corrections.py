"""Apply feed messages to observations as upserts and deletes, using each reading's latest message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.functions.readings import has_station_and_date
from isohyet.schema import FEED_SCHEMA, OBSERVATION_COLUMNS, READING_KEY


def has_reading_key() -> Column:
    """Return whether a message has a station, date and element. Messages missing any are ignored."""
    return has_station_and_date() & F.col("element").isNotNull()


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return each reading's latest message by ``sent_at``, breaking ties by the highest ``feed_id``."""
    order_cols = ("sent_at", "feed_id")
    payload_cols = [
        name for name in FEED_SCHEMA.names if name not in (*READING_KEY, *order_cols)
    ]
    return (
        feed.filter(has_reading_key())
        .groupBy(*READING_KEY)
        .agg(F.max(F.struct(*order_cols, *payload_cols)).alias("newest"))
        .select(*READING_KEY, "newest.*")
        .select(*FEED_SCHEMA.names)
    )


def apply_corrections(observations: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Upsert each reading's latest message, replacing all its rows, or delete them if it is withdrawn."""
    unchanged_df = observations.join(latest_messages, list(READING_KEY), "left_anti")
    upserts_df = latest_messages.filter(~F.col("withdrawn"))
    return unchanged_df.select(*OBSERVATION_COLUMNS).union(
        upserts_df.select(*OBSERVATION_COLUMNS)
    )
