"""Top-k selection and row numbering that never sort a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.vectors import array_literal
from matinee.operators.partitioning import get_task_count
from matinee.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its low bits.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    k: int,
    group_cols: Sequence[str],
    order_by: SortOrder,
    rank_col: str = "list_rank",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    For a typical small `k`, Spark limits each group to `k` rows per task before the shuffle, so
    skewed groups add no extra cost. For a larger `k`, a salted first pass has the same effect.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    elif k > threshold:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_task_count(df)))
        df = _top_k_by_window(df, k, [*group_cols, salt], order_by, rank_col).drop(
            rank_col
        )
    return _top_k_by_window(df, k, group_cols, order_by, rank_col)


def _top_k_by_window(
    df: DataFrame, k: int, group_cols: SortOrder, order_by: SortOrder, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_global_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a zero-based global row number as `number`. The sort order must have no ties.

    Rows are range-partitioned, sorted and materialized; only per-partition counts are collected.
    """
    tagged = df.orderBy(*order_by).withColumn("tag", F.monotonically_increasing_id())
    materialized = materialize(tagged, "numbered")
    partition_id = F.shiftright("tag", _ROW_BITS).cast("int")
    counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets, preceding_rows = [], 0
    for index in range(max(counts, default=0) + 1):
        offsets.append(preceding_rows - (index << _ROW_BITS))
        preceding_rows += counts.get(index, 0)
    row_number = F.col("tag") + F.get(array_literal(offsets, "bigint"), partition_id)
    return materialized.select(*df.columns, row_number.alias("number"))
