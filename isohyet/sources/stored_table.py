"""A partitioned Parquet table with atomic commits, so a failed job never leaves a partial update.

Overwriting Parquet partitions in place deletes the old files before the new ones are available.
Instead, each change is written to a new directory and becomes visible when a small commit file
lists the directories in the new table version. Nothing is ever deleted, so a DataFrame read before
a change remains a valid snapshot.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isohyet.joins import null_safe_filter_by_key
from isohyet.session import create_empty_df
from isohyet.sizing import bounded_tasks, is_large
from isohyet.sources import filesystem
from isohyet.workspace import materialized_briefly

Partition = int | None

# Maximum number of changed keys in a single broadcast.
MAX_BROADCAST_KEYS = 400_000
# If output files would average fewer rows than this, shuffle by partition before writing.
LEAST_ROWS_PER_FILE = 25_000

_PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """The table at ``path``, as of its latest commit.

    The partition value is an integer: either a low-cardinality column, such as a year, or a SQL
    expression from :mod:`isohyet.sources.layouts`. Commits use optimistic concurrency: if two
    writers start from the same version, the second to commit gets a ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._latest_version()
        self._committed = {}
        if self.exists:
            commit_json = filesystem.read_text(spark, self._commit_path(self.version))
            self._committed = json.loads(commit_json)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed streaming batch, or -1 if there is none."""
        return self._state.get("last_batch", -1)

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return set(self._state["folders"].values())

    def create(self, schema: StructType, partition_by: str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._commit(
                schema=schema.toNullable().json(), partition_by=partition_by, folders={}
            )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        schema = StructType.fromJson(json.loads(self._state["schema"]))
        paths = [
            f"{self.path}/{folder}"
            for folder, partition in self._state["folders"].items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values of ``rows``."""
        partitions_df = rows.selectExpr(self._state["partition_by"]).distinct()
        return {row[0] for row in partitions_df.collect()}

    def replace(
        self, rows: DataFrame, partition_by: str, clustered: bool = False
    ) -> None:
        """Create or replace the table with ``rows``.

        If ``clustered`` is true (see :func:`is_clustered`), the write skips the shuffle.
        """
        schema = rows.schema.toNullable().json()
        folders = self._write(rows, partition_by, clustered)
        self._commit(schema=schema, partition_by=partition_by, folders=folders)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition], batch_id: int = -1
    ) -> None:
        """Drop the given partitions and append ``rows`` in a single commit."""
        retained_folders = self._folders_outside(partitions)
        new_folders = self._write(rows, self._state["partition_by"])
        self._commit(
            folders=retained_folders | new_folders,
            last_batch=max(batch_id, self.last_batch),
        )

    def append(self, rows: DataFrame, batch_id: int = -1) -> None:
        """Append rows without rewriting existing data."""
        self.replace_partitions(rows, (), batch_id)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table, using null-safe equality.

        The key must determine the partition, and only the partitions of ``rows`` are scanned.
        For a small input, a semi join first finds the matching keys, which lets Spark broadcast
        the input and avoid shuffling the table. A large input uses a single anti join instead, so
        each side is shuffled once. ``rows`` is evaluated several times.
        """
        source_counts = self._rows_per_partition(rows) if self.partitions else {}
        target_df = self.read(source_counts)
        n_source_rows = sum(source_counts.values())
        with bounded_tasks(
            self.spark, n_source_rows + (target_df.count() if source_counts else 0)
        ):
            if n_source_rows <= MAX_BROADCAST_KEYS:
                target_df = (
                    null_safe_filter_by_key(target_df, rows, keys, "semi")
                    .select(*keys)
                    .distinct()
                )
            self.append(null_safe_filter_by_key(rows, target_df, keys, "anti"))

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Replace the existing rows for every key in ``changes``, using null-safe equality.

        A change for which ``keep`` is not true is treated as a delete. The key must determine the
        partition. Only partitions containing a changed key are rewritten; new keys are appended.
        """
        source_counts = self._rows_per_partition(changes) if self.partitions else {}
        candidate_counts = {
            partition: source_counts[partition]
            for partition in self.partitions & set(source_counts)
        }
        target_df = self.read(candidate_counts)
        upserts_df = (changes if keep is None else changes.filter(keep)).select(
            *target_df.columns
        )
        n_target_rows = target_df.count() if candidate_counts else 0
        with bounded_tasks(self.spark, n_target_rows + sum(source_counts.values())):
            if is_large(n_target_rows):
                partitions, new_folders = self._rewrite_without(
                    changes, keys, candidate_counts
                )
                new_folders |= self._write(upserts_df, self._state["partition_by"])
                self._commit(folders=self._folders_outside(partitions) | new_folders)
            else:
                partitions = self.partitions_of(
                    null_safe_filter_by_key(target_df, changes, keys, "semi")
                )
                unchanged_df = null_safe_filter_by_key(
                    self.read(partitions), changes, keys, "anti"
                )
                self.replace_partitions(unchanged_df.union(upserts_df), partitions)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by this version, for a retention policy to expire by age.

        These include replaced partitions, aborted writes and any writes still in progress.
        """
        return [
            f"{self.path}/{folder}"
            for write_folder in filesystem.list_child_names(self.spark, self.path)
            if write_folder.startswith("write=")
            for folder in self._partition_folders(write_folder)
            if folder not in self._state["folders"]
        ]

    @property
    def _state(self) -> dict:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._committed

    def _rows_per_partition(self, rows: DataFrame) -> dict[Partition, int]:
        return dict(rows.groupBy(F.expr(self._state["partition_by"])).count().collect())

    def _rewrite_without(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        change_counts: Mapping[Partition, int],
    ) -> tuple[set[Partition], dict[str, Partition]]:
        """Rewrite the affected partitions without the changed keys, but do not commit.

        Returns those partitions and the new directories. Keys are broadcast for a batch of
        partitions at a time to bound the broadcast size. A single partition that exceeds the limit
        falls back to a shuffle join.
        """
        partition_by = self._state["partition_by"]
        replaced_partitions, new_folders = set(), {}
        keys_df = changes.select(*keys, F.expr(partition_by).alias(_PARTITION_COLUMN))
        candidate_keys_df = keys_df.filter(_partition_filter(change_counts)).sort(
            _PARTITION_COLUMN
        )
        with materialized_briefly(candidate_keys_df, self.spark) as changed_keys_df:
            for batch, n_keys in _batch_partitions(change_counts):
                use_broadcast = n_keys <= MAX_BROADCAST_KEYS
                batch_keys_df = changed_keys_df.filter(_partition_filter(batch))
                batch_keys_df = (
                    F.broadcast(batch_keys_df) if use_broadcast else batch_keys_df
                )
                affected_partitions = self.partitions_of(
                    null_safe_filter_by_key(
                        self.read(batch), batch_keys_df, keys, "semi"
                    )
                )
                if affected_partitions:
                    target_df = self.read(affected_partitions)
                    unchanged_df = null_safe_filter_by_key(
                        target_df, batch_keys_df, keys, "anti"
                    )
                    clustered = use_broadcast and is_clustered(target_df, partition_by)
                    new_folders |= self._write(unchanged_df, partition_by, clustered)
                    replaced_partitions |= affected_partitions
        return replaced_partitions, new_folders

    def _folders_outside(
        self, partitions: Collection[Partition]
    ) -> dict[str, Partition]:
        return {
            folder: partition
            for folder, partition in self._state["folders"].items()
            if partition not in partitions
        }

    def _write(
        self, rows: DataFrame, partition_by: str, clustered: bool = False
    ) -> dict[str, Partition]:
        if partition_by not in rows.columns:
            rows = rows.withColumn(_PARTITION_COLUMN, F.expr(partition_by))
            partition_by = _PARTITION_COLUMN
            # Rebalance unclustered data, or every task would write a file to every partition.
            rows = rows if clustered else rows.hint("rebalance", _PARTITION_COLUMN)
        write_folder = f"write=w{uuid.uuid4().hex}"
        rows.write.partitionBy(partition_by).parquet(f"{self.path}/{write_folder}")
        return self._partition_folders(write_folder)

    def _partition_folders(self, write_folder: str) -> dict[str, Partition]:
        folders = {}
        for name in filesystem.list_child_names(
            self.spark, f"{self.path}/{write_folder}"
        ):
            _, _, value = name.partition("=")
            if value:
                folders[f"{write_folder}/{name}"] = (
                    None if value == _NULL_PARTITION else int(value)
                )
        return folders

    def _commit(self, **updates: object) -> None:
        state = self._committed | updates
        filesystem.publish_text(
            self.spark, self._commit_path(self.version + 1), json.dumps(state)
        )
        self.version += 1
        self._committed = state

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        folder = f"{self.path}/_commits"
        if not filesystem.exists(self.spark, folder):
            return 0
        names = filesystem.list_child_names(self.spark, folder)
        matches = (re.fullmatch(r"([0-9]+)\.json", name) for name in names)
        return max((int(match[1]) for match in matches if match), default=0)


def is_clustered(rows: DataFrame, partition_by: str) -> bool:
    """Return whether an unshuffled write would average at least ``LEAST_ROWS_PER_FILE``."""
    task_partitions_df = rows.select(
        F.spark_partition_id().alias("task"),
        F.expr(partition_by).alias(_PARTITION_COLUMN),
    )
    avg_rows_per_file = (
        task_partitions_df.groupBy("task", _PARTITION_COLUMN)
        .count()
        .agg(F.avg("count"))
        .first()[0]
    )
    return (avg_rows_per_file or 0) >= LEAST_ROWS_PER_FILE


def _partition_filter(partitions: Collection[Partition]) -> Column:
    in_partitions = F.col(_PARTITION_COLUMN).isin(
        *(partition for partition in partitions if partition is not None)
    )
    return (
        in_partitions | F.col(_PARTITION_COLUMN).isNull()
        if None in partitions
        else in_partitions
    )


def _batch_partitions(
    key_counts: Mapping[Partition, int],
) -> Iterator[tuple[set[Partition], int]]:
    """Yield batches of consecutive partitions with their total key count.

    Only a single-partition batch can exceed ``MAX_BROADCAST_KEYS``.
    """
    batch, total = set(), 0
    for partition in sorted(key_counts, key=lambda partition: partition or 0):
        if batch and total + key_counts[partition] > MAX_BROADCAST_KEYS:
            yield batch, total
            batch, total = set(), 0
        batch.add(partition)
        total += key_counts[partition]
    yield batch, total
