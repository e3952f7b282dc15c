"""Skew-tolerant joins to user and movie lookup tables."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import product
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.partitioning import get_task_count, compute_tile_count
from matinee.session import override_conf
from matinee.sources.scratch import materialize_bucketed

# Keys with at least this fraction of the rows are salted, so there are at most 200 hot keys. Milder
# skew is left to adaptive query execution (AQE).
HOT_KEY_THRESHOLD = 0.005

_SAMPLE_FRACTION = 0.05
_FEWEST_ROWS_PER_BUCKET = 20_000
_ROWS_PER_BUCKET = 1_000_000

# Maximum table size, in compressed bytes, that is worth rebroadcasting for every micro-batch.
_REPEATED_BROADCAST_BYTES = 512 << 10

# AQE falls back to the first setting only when the second is unset.
_BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)

# Cache of hot keys for recent query plans. They only control salting, so a stale entry cannot
# affect correctness.
_MAX_CACHED_PLANS = 64
_hot_key_cache: dict[tuple, dict[str, list[int]]] = {}


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    """Parse a size such as `10MB` into bytes. Return -1 for a negative (disabled) setting."""
    if size.startswith("-"):
        return -1
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def limit_broadcast_size(*sessions: SparkSession) -> Iterator[None]:
    """Temporarily cap the broadcast thresholds for joins that run in every micro-batch.

    Spark does not reuse broadcasts across queries, so it would collect all profiles and the whole
    catalogue for each batch. Micro-batches run in their own session, which must also be passed in.
    """
    with ExitStack() as stack:
        for spark, key in product(sessions, _BROADCAST_THRESHOLD_KEYS):
            if (size := spark.conf.get(key)) is not None:
                limit = min(_parse_byte_size(spark, size), _REPEATED_BROADCAST_BYTES)
                stack.enter_context(override_conf(spark, key, str(limit)))
        yield


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Find the hashes of each key column's frequent values, including null, in bounded memory."""
    if not keys:
        return {}
    hashes = rows.select([F.xxhash64(key).alias(key) for key in keys])
    cache_key = (hashes._jdf.queryExecution().optimizedPlan().semanticHash(), *keys)
    if (hot_hashes := _hot_key_cache.get(cache_key)) is None:
        frequent_items = (
            hashes.sample(_SAMPLE_FRACTION, seed=0)
            .freqItems(keys, HOT_KEY_THRESHOLD)
            .first()
        )
        if len(_hot_key_cache) >= _MAX_CACHED_PLANS:
            _hot_key_cache.clear()
        hot_hashes = _hot_key_cache[cache_key] = dict(zip(keys, frequent_items))
    return hot_hashes


def _is_hot_key(hot_hashes: list[int], rows: DataFrame, key: str) -> Column:
    # Equal keys only produce the same hash if both sides have the same data type.
    return F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType)).isin(hot_hashes)


def is_hot(rows: DataFrame, key: str) -> Column:
    """Build a predicate for the hot keys in `rows` (at most 200), usable on any table with `key`."""
    return _is_hot_key(_find_hot_key_hashes(rows, [key])[key], rows, key)


def _add_salt(rows: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    # The partition id spreads out exact duplicates and, unlike a random salt, is stable on retry.
    salt = F.pmod(
        F.hash(*rows.columns).cast("bigint") + F.spark_partition_id(), F.lit(num_salts)
    )
    return rows.withColumn("salt", F.when(is_hot, salt.cast("int")).otherwise(0))


def _replicate_hot_keys(table: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0)))
    return table.withColumn("salt", salts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on `join_keys`, salting rows that match `is_hot` to spread them across all tasks.

    The hot-key rows of `table` are replicated to every task, so there must be few of them. Salting
    is skipped if Spark will broadcast `table`. `how` may be any join type that does not preserve
    unmatched rows of `table`.
    """
    if _will_be_broadcast(table):
        return rows.join(table, list(join_keys), how)
    num_tasks = get_task_count(rows)
    replicated = _replicate_hot_keys(table, is_hot, num_tasks)
    return (
        _add_salt(rows, is_hot, num_tasks)
        .join(replicated, [*join_keys, "salt"], how)
        .drop("salt")
    )


def attach(
    rows: DataFrame,
    how: str = "inner",
    like: DataFrame | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Join each lookup table to `rows`, using its keyword argument name as the join key.

    Hot keys are salted for tables that are too large to broadcast. Detecting them scans the key
    columns once, and the result is cached for later joins. If `rows` is expensive to compute, pass
    a materialized DataFrame with similar key skew as `like`, to be scanned instead.
    """
    shuffle_keys = [
        key for key, table in tables.items() if not _will_be_broadcast(table)
    ]
    skew_source = rows if like is None else like
    hot_hashes = _find_hot_key_hashes(skew_source, shuffle_keys)
    for key, table in tables.items():
        if key in hot_hashes:
            rows = salted_join(
                rows, table, [key], _is_hot_key(hot_hashes[key], skew_source, key), how
            )
        else:
            rows = rows.join(table, key, how)
    return rows


@dataclass(frozen=True)
class BucketedRows:
    """Rows bucketed by a join key, so that repeated joins shuffle only the lookup tables."""

    rows: DataFrame
    key: str
    is_hot: Column
    buckets: int

    @classmethod
    def store(cls, rows: DataFrame, key: str, like: DataFrame | None = None) -> Self:
        """Bucket `rows` in one shuffle, salting hot keys across all buckets. See `attach` for `like`."""
        skew_source = rows if like is None else like
        num_buckets = compute_tile_count(
            rows, skew_source.count(), _FEWEST_ROWS_PER_BUCKET, _ROWS_PER_BUCKET
        )
        is_hot_key = is_hot(skew_source, key) if num_buckets > 1 else F.lit(False)
        bucketed = materialize_bucketed(
            _add_salt(rows, is_hot_key, num_buckets),
            "buckets",
            [key, "salt"],
            num_buckets,
        )
        return cls(bucketed, key, is_hot_key, num_buckets)

    def attach(self, table: DataFrame) -> DataFrame:
        """Inner join the bucketed rows to `table`."""
        replicated = _replicate_hot_keys(table, self.is_hot, self.buckets)
        return self.rows.join(replicated.hint("merge"), [self.key, "salt"]).drop("salt")
