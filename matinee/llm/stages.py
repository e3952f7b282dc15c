"""Materialize intermediate results and clean up temporary data."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.scratch import new_scratch_path, scratch_scope
from matinee.sources.tables import write_bucketed, write_table

# By default, Spark retains shuffle files until garbage collection happens to run.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Stage(ExitStack):
    """Context manager that deletes its scratch tables on exit, except those passed to `keep`."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__()
        self._folder = new_scratch_path(spark, label)
        self._numbers = count()
        self.enter_context(scratch_scope(spark))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` so that it remains available after the context exits."""
        return _write(df, f"{self._folder}/{next(self._numbers)}")

    def keep_by(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like `keep`, but bucket by `key` to avoid later shuffles on that key."""
        with _override_conf(df.sparkSession, _WRITE_CONF):
            return write_bucketed(
                df, f"{self._folder}/{next(self._numbers)}", key, num_buckets
            )


def store(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage, where it survives executor loss, and read it back."""
    return _write(df, new_scratch_path(df.sparkSession, label))


def _write(df: DataFrame, path: str) -> DataFrame:
    with _override_conf(df.sparkSession, _WRITE_CONF):
        return write_table(df, path)


@contextmanager
def _override_conf(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
