"""Read the feed as a stream and apply it to a stored table with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from isohyet.schema import FEED_SCHEMA
from isohyet.sources import filesystem
from isohyet.sources.stored_table import StoredTable
from isohyet.workspace import materialized_briefly

BatchWriter = Callable[[StoredTable, DataFrame, int], None]

# Number of station hash buckets in a new table. A batch rewrites only the buckets in which it
# changes a row, so large networks benefit from more buckets.
STATION_BUCKETS = 16

# State is unbounded without a watermark, so keep it on disk unless the session overrides this.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FeedTable:
    """A streaming query and the table that it maintains."""

    spark: SparkSession
    query: StreamingQuery
    table_dir: str
    columns: Sequence[str]

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        return StoredTable(self.spark, self.table_dir).read().select(*self.columns)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table."""
        self.query.awaitTermination()
        return self.read()


def read_feed(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream from a directory of Parquet files or from a single file."""
    # By default Spark would skip a file that arrives with a timestamp more than a week old.
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if filesystem.is_file(spark, path):
        # Spark's file stream source accepts a single file only as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def start_table_stream(
    changes: DataFrame,
    output_dir: str,
    batch_writer: BatchWriter,
    *,
    partition_by: str,
    schema: StructType | None = None,
    hidden: Sequence[str] = (),
    interval: str | None = None,
) -> FeedTable:
    """Start a stream that applies each batch of ``changes`` to a table using ``batch_writer``.

    ``output_dir`` contains ``table`` and ``checkpoint``; reusing it resumes from the checkpoint. A
    batch committed just before a stop is replayed, and is skipped only if ``batch_writer`` recorded
    its id in the table, so non-idempotent writers must record it. Without a trigger ``interval``,
    such as "1 minute", the stream processes the available data and then stops.
    """
    spark = changes.sparkSession
    table_dir = f"{output_dir}/table"
    schema = changes.schema if schema is None else schema
    StoredTable(spark, table_dir).create(schema, partition_by)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run once. Reading it back in the caller's
        # session enables adaptive joins, which broadcast small batches and split skewed stations.
        with materialized_briefly(batch, spark) as materialized_batch:
            table = StoredTable(spark, table_dir)
            if batch_id > table.last_batch:
                batch_writer(table, materialized_batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_conf_defaults(spark, STATE_STORE_CONF):
        query = (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )
    return FeedTable(
        spark, query, table_dir, [name for name in schema.names if name not in hidden]
    )


def make_upsert_writer(*keys: str, keep: Column | None = None) -> BatchWriter:
    """Return an idempotent writer that passes each batch to :meth:`StoredTable.upsert`."""
    return lambda table, batch, _: table.upsert(batch, keys, keep)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
