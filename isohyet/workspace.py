"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from isohyet.session import changed_setting, is_local_mode
from isohyet.sources.filesystem import temporary_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and gets a temporary folder. On a cluster
    that would scatter files over the executors' own disks, so it is an error there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isohyet-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/isohyet-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it to Parquet in the shared directory and reading it back.

    Besides truncating the lineage, this gives the planner accurate size statistics. It then
    broadcasts the result only if it is below ``spark.sql.autoBroadcastJoinThreshold``, and
    shuffles it otherwise.
    """
    return _round_trip_parquet(
        rows, make_scratch_path(rows.sparkSession, "stage"), rows.sparkSession
    )


@contextmanager
def materialized_briefly(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the result with ``spark`` and delete it on exit."""
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        yield _round_trip_parquet(rows, f"{temp_dir}/rows", spark)


class ScratchSpace:
    """Context manager that tracks an operator's intermediate tables and deletes them on exit.

    The operator's result must not depend on them, so pass it through :func:`materialize`.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, ExitStack]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as an intermediate table and track it for cleanup."""
        cleanup = ExitStack()
        table = cleanup.enter_context(materialized_briefly(rows, rows.sparkSession))
        self._tables.append((table, cleanup))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables early, ignoring DataFrames that were not returned by :meth:`hold`."""
        for index, (table, cleanup) in reversed(list(enumerate(self._tables))):
            if any(table is other for other in tables):
                cleanup.close()
                del self._tables[index]

    def replace(self, previous_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize an iteration's ``rows``, then release the table they were derived from."""
        table = self.hold(rows)
        self.release(previous_table)
        return table


def _round_trip_parquet(
    rows: DataFrame, path: str, read_session: SparkSession
) -> DataFrame:
    # The shuffle files are not needed once the table is written. Without eager cleanup they would
    # fill the executors' disks until the next garbage collection.
    with changed_setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return read_session.read.schema(rows.schema).parquet(path)
