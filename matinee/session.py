"""Spark session setup for CLI jobs, and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The hottest keys are salted; adaptive execution splits moderately skewed partitions. With
    # thousands of partitions it only detects them if shuffle block sizes are recorded accurately.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Late ratings are never dropped, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh generates the same classes every batch, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression slows each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to (reference count, value before the first override).
_active_overrides: dict[tuple, tuple[int, str]] = {}
_overrides_lock = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the cluster."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("matinee").config(map=conf).getOrCreate()


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. If threads overlap, the last to exit restores it."""
    override_key = spark._jsparkSession, key
    with _overrides_lock:
        ref_count, original_value = _active_overrides.get(override_key) or (
            0,
            spark.conf.get(key),
        )
        spark.conf.set(key, value)
        _active_overrides[override_key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _active_overrides.pop(override_key)
            if ref_count > 1:
                _active_overrides[override_key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)
