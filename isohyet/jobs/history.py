"""History of the feed messages applied to a table, stored in a sidecar table.

The history prevents a late-arriving message from overwriting a newer one from an earlier run.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from isohyet.operators.corrections import has_reading_key, get_latest_messages
from isohyet.schema import FEED_SCHEMA, READING_KEY
from isohyet.session import create_empty_df
from isohyet.sources.stored_table import StoredTable

_YEAR_PARTITION_EXPR = "year(obs_date)"


class MessageHistory:
    """Append-only log of every message that was at some point the latest for its reading key."""

    def __init__(self, table: StoredTable):
        self._messages = StoredTable(table.spark, f"{table.path}/applied_messages")
        self._messages.create(FEED_SCHEMA, _YEAR_PARTITION_EXPR)

    def read(self, years: Collection[int]) -> DataFrame:
        """Read the recorded messages for the given observation years."""
        return self._messages.read(years).select(*FEED_SCHEMA.names)

    def deciding(self, feed: DataFrame) -> DataFrame:
        """Return the latest message, incoming or recorded, for each reading key in ``feed``."""
        messages = feed.filter(has_reading_key()).select(*FEED_SCHEMA.names)
        if self._messages.partitions:
            history_df = self.read(self._messages.partitions_of(messages))
            matched_df = history_df.join(messages, list(READING_KEY), "semi")
            messages = messages.unionByName(matched_df)
        return get_latest_messages(messages)

    def record(self, messages: DataFrame) -> None:
        """Append messages that are not yet recorded. The input is evaluated multiple times."""
        self._messages.append_missing(messages, ["feed_id", "sent_at", *READING_KEY])

    def forget(self) -> None:
        """Clear the history after the parent table has been overwritten."""
        if self._messages.partitions:
            self._messages.replace(
                create_empty_df(self._messages.spark, FEED_SCHEMA), _YEAR_PARTITION_EXPR
            )
