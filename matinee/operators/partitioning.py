"""Helpers for partitioning work across tasks and collecting small results to the driver."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.functions.vectors import array_literal

_MAX_REMAPPED_TILES = 4096


def get_core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_task_count(df: DataFrame) -> int:
    """Return the task count for a stage whose cost Spark cannot estimate from its input size."""
    return max(
        get_core_count(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Ensure a file scan has at least one partition per core before expensive per-row work.

    Large tables already have enough splits and are returned unchanged.
    """
    num_cores = get_core_count(scan)
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )


def compute_tile_count(
    df: DataFrame, total_cost: float, min_tile_cost: float, max_tile_cost: float
) -> int:
    """Return a tile count that keeps each tile within `max_tile_cost` and every core busy.

    Fewer cores are used when each would get less than `min_tile_cost`, as it is not worth the split.
    """
    num_cores = get_core_count(df)
    min_tiles = math.ceil(total_cost / max_tile_cost)
    if min_tiles > num_cores:
        return math.ceil(min_tiles / num_cores) * num_cores
    return max(1, min_tiles, min(num_cores, int(total_cost // min_tile_cost)))


def group_by_tile(df: DataFrame, num_tiles: int, tile_col: str = "tile") -> GroupedData:
    """Group by tile ID, assigning tiles to tasks round-robin.

    Tiles are few and equally expensive, so hash partitioning would leave some tasks idle.
    """
    num_tasks = max(1, min(num_tiles, get_task_count(df)))
    # Re-alias the columns so that two groupings of the same DataFrame can be cogrouped.
    assigned = df.toDF(*df.columns).withColumn(
        "task", F.pmod(tile_col, F.lit(num_tasks)).cast("int")
    )
    return assigned.repartitionById(num_tasks, "task").groupBy("task", tile_col)


def stream_by_tile(
    build_side: DataFrame,
    stream_side: DataFrame,
    num_tiles: int,
    process_tile: Callable[
        [pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    schema: StructType | str,
) -> DataFrame:
    """Run one task per `tile`, buffering its `build_side` and streaming `stream_side` in batches."""
    build_cols = build_side.drop("tile").columns
    stream_cols = stream_side.drop("tile").columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, remaining = [], ()
        for batch in batches:
            num_build_rows = batch["is_held"].true_count
            buffered.append(batch.slice(0, num_build_rows).select(build_cols))
            if num_build_rows < len(batch):
                remaining = chain([batch.slice(num_build_rows)], batches)
                break
        if buffered:
            yield from process_tile(
                pa.Table.from_batches(buffered),
                (stream_batch.select(stream_cols) for stream_batch in remaining),
            )

    combined = build_side.withColumn("is_held", F.lit(True)).unionByName(
        stream_side, allowMissingColumns=True
    )
    repartitioned = combined.repartitionById(num_tiles, F.col("tile").cast("int"))
    return repartitioned.sortWithinPartitions(F.desc("is_held")).mapInArrow(
        process_partition, schema
    )


def rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly `target_rows` rows."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffered).combine_chunks()


def balanced_partition_key(tile: Column, num_tiles: int, df: DataFrame) -> Column:
    """Map tile IDs to keys that hash into `num_tiles` buckets with one tile per bucket.

    Large tile counts balance well without remapping, so their IDs are returned unchanged.
    """
    if num_tiles > _MAX_REMAPPED_TILES:
        return tile
    candidates = df.sparkSession.range(64 * num_tiles, numPartitions=1)
    keys = (
        candidates.groupBy(F.pmod(F.hash("id"), F.lit(num_tiles)))
        .agg(F.min("id"))
        .collect()
    )
    return array_literal(sorted(key for _, key in keys), "bigint")[
        tile.cast("int") % len(keys)
    ]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def _sum_by_position(
    df: DataFrame, array_col: str, group_cols: Sequence[str]
) -> DataFrame:
    elements = df.select(
        *group_cols, F.posexplode(array_col).alias("position", "value")
    )
    return elements.groupBy(*group_cols, "position").agg(F.sum("value").alias("value"))


def sum_arrays(df: DataFrame, array_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Sum equal-length arrays element-wise per group, without shuffling a group to one task."""
    sorted_elements = F.sort_array(F.collect_list(F.struct("position", "value")))
    return (
        _sum_by_position(df, array_col, group_cols)
        .groupBy(*group_cols)
        .agg(sorted_elements["value"].alias(array_col))
    )


def collect_array_sum(df: DataFrame, array_col: str, length: int) -> np.ndarray:
    """Collect the element-wise sum of arrays of size `length`, or zeros if there are no rows."""
    sums = _sum_by_position(df, array_col, ()).toArrow()
    result = np.zeros(length)
    result[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return result
