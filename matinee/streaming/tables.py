"""Parquet tables with exactly-once micro-batch writes.

Spark replays a micro-batch if a run fails before committing it. To make writes idempotent, each
batch is written to a staging folder and renamed to `batch_id=N`, or skipped if that folder exists.
Stored data is never overwritten or deleted. Like Spark's own streaming checkpoints, this requires
a file system with atomic renames.
"""

import math
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import exists, list_partition_folders, publish_folder
from matinee.sources.tables import create_small_dataframe

# Batch ID reserved for a job's initial historical data. Spark's micro-batch IDs start at 0.
HISTORY_BATCH_ID = -1

SNAPSHOT_AFTER_BATCHES = 32


def is_snapshot_due(num_recent: int, num_stored: int, min_batches: int) -> bool:
    """Return whether rereading recent batches has cost as much as copying all stored batches.

    A snapshot also requires at least `min_batches` recent batches.
    """
    return num_recent >= min_batches and num_recent * (num_recent + 1) >= 2 * num_stored


class BatchLog:
    """An append-only table, partitioned by micro-batch. Reads are empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def __contains__(self, batch_id: int) -> bool:
        return exists(self.spark, self._folder(batch_id))

    def folders(self, through: float = math.inf) -> dict[int, str]:
        """Map stored batch IDs up to and including `through` to folders, in ascending order."""
        partitions = list_partition_folders(self.spark, self.path, "batch_id")
        return {
            batch_id: path
            for batch_id, path in partitions.items()
            if batch_id <= through
        }

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it already exists, and return the stored rows."""
        if batch_id not in self:
            staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            publish_folder(self.spark, staging_path, self._folder(batch_id))
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single stored batch."""
        return self._scan([self._folder(batch_id)])

    def read(self, through: float = math.inf) -> DataFrame:
        """Read all batches up to and including `through`."""
        return self._scan(self.folders(through).values())

    def last_id(self, through: float = math.inf) -> float:
        """Return the highest stored batch ID up to and including `through`, or -inf if none."""
        return max(self.folders(through), default=-math.inf)

    def last(self, through: float = math.inf) -> DataFrame:
        """Read the latest batch up to and including `through`."""
        return self._scan(list(self.folders(through).values())[-1:])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := list(folders):
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_small_dataframe(self.spark, [], self.schema)


class UpsertTable(BatchLog):
    """A keyed merge-on-read table that periodically compacts its changes into a snapshot.

    `merge` must reduce any mix of old and new rows to the current ones, regardless of row order or
    how often it is applied. A snapshot takes the ID of the last batch it includes. The history
    batch is already large, so it is excluded from snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_after: int = SNAPSHOT_AFTER_BATCHES,
    ):
        super().__init__(spark, path, schema)
        self.merge = merge
        self.snapshot_after = snapshot_after
        self.snapshots = BatchLog(spark, f"{path}/_snapshots", schema)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch of changes. Replaying a batch is idempotent."""
        batch_paths = self.folders(batch_id - 1)
        snapshot_id = self.snapshots.last_id()
        recent_ids = [
            stored_id
            for stored_id in batch_paths
            if stored_id > max(snapshot_id, HISTORY_BATCH_ID)
        ]
        if is_snapshot_due(len(recent_ids), len(batch_paths), self.snapshot_after):
            change_paths = [
                path
                for path in self._in_use(batch_id - 1)
                if path != batch_paths.get(HISTORY_BATCH_ID)
            ]
            self.snapshots.append(
                recent_ids[-1], self.merge(self._scan(change_paths)).hint("rebalance")
            )
        self.append(batch_id, df)

    def read(self, through: float = math.inf) -> DataFrame:
        """Read the merged table as of batch `through`."""
        return self.merge(self._scan(self._in_use(through)))

    def changes(self) -> DataFrame:
        """Read the latest snapshot and later batches without merging, excluding the history."""
        return self._scan(
            path
            for path in self._in_use(math.inf)
            if path != self._folder(HISTORY_BATCH_ID)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that `read` no longer scans, so a retention policy can expire them."""
        all_paths = {*self.folders().values(), *self.snapshots.folders().values()}
        return sorted(all_paths.difference(self._in_use(math.inf)))

    def _in_use(self, through: float) -> list[str]:
        snapshots = self.snapshots.folders(through)
        snapshot_id = max(snapshots, default=HISTORY_BATCH_ID)
        batch_paths = [
            path
            for n, path in self.folders(through).items()
            if n > snapshot_id or n == HISTORY_BATCH_ID
        ]
        return list(snapshots.values())[-1:] + batch_paths
