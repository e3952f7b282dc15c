"""Intermediate tables in the cluster's shared checkpoint folder.

A table written there survives executor loss, truncates the lineage of downstream DataFrames, and
has a known size, so Spark broadcasts it only when it is actually small.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from matinee.session import override_conf
from matinee.sources.files import resolve_hadoop_path
from matinee.sources.tables import MAX_BUCKETS, write_bucketed

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="matinee-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, registered with the active scope, if any."""
    path = f"{_get_scratch_root(spark)}/matinee-{label}-{uuid.uuid4().hex}"
    scope_paths = _scoped_scratch_paths.get()
    if scope_paths is not None:
        scope_paths.append(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute the DataFrame once, write it to the shared folder and return the stored table."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but delete shuffle files immediately instead of on garbage collection."""
    with override_conf(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(df, label)


def materialize_bucketed(
    df: DataFrame, label: str, key: str | list[str], num_buckets: int
) -> DataFrame:
    """Like `materialize`, but bucketed by `key`, so that grouping by it needs no shuffle."""
    num_buckets = min(num_buckets, MAX_BUCKETS)
    path = new_scratch_path(df.sparkSession, label)
    columns = [key] if isinstance(key, str) else key
    return write_bucketed(
        df.repartition(num_buckets, *columns), path, columns, num_buckets
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, remove only the scratch folders created inside the block.

    Results are lazy and may read from scratch folders, so write or collect them before exiting.
    """
    scope_paths: list[str] = []
    token = _scoped_scratch_paths.set(scope_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        _remove_scratch_folders(spark, scope_paths)


class RollingScratch:
    """Scratch storage for a loop in which each iteration needs only the previous one's output."""

    def __init__(self, spark: SparkSession):
        self._spark, self._latest = spark, []

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Remove the previous iteration's scratch folders once the block has succeeded."""
        scope_paths: list[str] = []
        token = _scoped_scratch_paths.set(scope_paths)
        try:
            yield
        finally:
            _scoped_scratch_paths.reset(token)
            if (outer_scope_paths := _scoped_scratch_paths.get()) is not None:
                outer_scope_paths.extend(scope_paths)
        _remove_scratch_folders(self._spark, self._latest)
        self._latest = scope_paths


def _remove_scratch_folders(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders whose paths `new_scratch_path` generated in this run."""
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
