"""Size the tasks of large jobs by a target row count.

Spark sizes its tasks by compressed bytes. An observation takes about three bytes in Parquet, under
twenty in a shuffle and over a hundred in memory, so on a large archive a default-sized task cannot
fit its sort buffer or hash table in memory and spills to disk.
"""

import math
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.session import changed_setting, get_shuffle_partitions
from isohyet.workspace import materialize

ROWS_PER_TASK = 1_000_000

# Each setting is capped at this many bytes per row, multiplied by ROWS_PER_TASK.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 4,
    "spark.sql.files.openCostInBytes": 0.125,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32,
}


def is_large(n_rows: int) -> bool:
    """Return whether ``n_rows`` could produce oversized tasks under the session's own settings."""
    return n_rows > 4 * ROWS_PER_TASK


def estimate_shuffle_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count for ``n_rows``, never below the session's setting."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Tune scan and shuffle partition sizes for ``n_rows`` input rows within a ``with`` block."""
    with ExitStack() as stack:
        if is_large(n_rows):
            overrides = {
                "spark.sql.shuffle.partitions": estimate_shuffle_partitions(
                    spark, n_rows
                )
            }
            for key, row_bytes in _BYTES_PER_ROW.items():
                overrides[key] = min(
                    get_conf_bytes(spark, key), math.ceil(row_bytes * ROWS_PER_TASK)
                )
            for key, value in overrides.items():
                stack.enter_context(changed_setting(spark, key, str(value)))
        yield


def materialize_if_large(result: DataFrame, source: DataFrame) -> DataFrame:
    """Return ``result``, materialized under :func:`bounded_tasks` if ``source`` is large.

    A lazy result would run with whatever settings are active when an action is called.
    """
    n_rows = 0 if source.isStreaming else source.count()
    if not is_large(n_rows):
        return result
    with bounded_tasks(source.sparkSession, n_rows):
        return materialize(result)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame from :func:`materialize` fits the auto-broadcast threshold."""
    spark = df.sparkSession
    files = spark.read.format("binaryFile").load(
        [unquote(path) for path in df.inputFiles()]
    )
    n_bytes = files.agg(F.sum("length")).first()[0] or 0
    return n_bytes <= get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size-valued session setting, such as ``64MB``, into bytes."""
    number, unit = re.match(
        r"\s*(-?[0-9]+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
