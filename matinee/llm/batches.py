"""Helpers for running NumPy code over text in Arrow batches of a few megabytes."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.operators.partitioning import get_task_count

# Processing a batch takes about 30 times its size in memory.
BATCH_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)


def nest_other_columns(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a struct `others` holding every column except `text`.

    The struct's fields are named by position to avoid name collisions.
    """
    renamed_df = docs.toDF(*(f"_{index}" for index in range(len(docs.columns))))
    id_col, text_col = (f"_{docs.columns.index(name)}" for name in ("doc_id", "text"))
    return renamed_df.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct(*renamed_df.drop(text_col).columns).alias("others"),
    )


def restore_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Undo `nest_other_columns`, given the original column names."""
    columns = [F.col("others")[field] for field in df.schema["others"].dataType.names]
    columns.insert(column_names.index("text"), F.col("text"))
    return df.select(*columns).toDF(*column_names)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        _to_arrow_array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_array(column: Sequence, dtype: pa.DataType) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
    )


def arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from columns, for use as the result of a grouped map function."""
    return pa.Table.from_batches([record_batch(columns, schema)])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose sizes total at most `limit`. Oversized items get their own range."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, offset + limit, "right"))
        )
        yield start, stop
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `limit` bytes of `column` each. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, limit):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    size_col: str = "text",
) -> DataFrame:
    """Apply `func` to size-limited Arrow batches, producing the columns in `output_ddl`."""
    schema = arrow_schema(output_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size_col):
            yield record_batch(func(batch), schema)

    return df.mapInArrow(process_partition, output_ddl)


def compute_text_fields(
    text: Column, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> Column:
    """Apply `func` to size-limited batches of text, returning one `output_ddl` struct per row."""
    schema = arrow_schema(output_ddl)

    @F.arrow_udf(StructType.fromDDL(output_ddl))
    def compute_fields(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in arrays
        ):
            yield record_batch(func(batch["text"]), schema).to_struct_array()

    return compute_fields(F.coalesce(text.cast("string"), F.lit("")))


def assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash rows into blocks of about `block_bytes`; return them with `block`, and the block count.

    Duplicate texts have different ids, so they spread over all blocks. Fully identical rows are
    salted with their partition id, which unlike a random salt is stable across task retries.
    """
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
        + _ROW_OVERHEAD_BYTES
    )
    num_blocks = max(1, math.ceil((df.agg(F.sum(size)).first()[0] or 0) / block_bytes))
    row_hash = F.xxhash64("doc_id", "text", F.spark_partition_id())
    return df.withColumn("block", F.pmod(row_hash, F.lit(num_blocks))), num_blocks


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    output_ddl: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to batches of complete groups and their offsets, producing `output_ddl`.

    Intended for large numbers of small groups, which would be slow to pass to Python one by one.
    The keys must be numeric, and the caller must bound the group size.
    """
    schema = arrow_schema(output_ddl)

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.r_[0, np.flatnonzero(key_changed) + 1, len(batch)]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_group = None
        for batch in filter(len, batches):
            buffer = (
                batch if last_group is None else pa.concat_batches([last_group, batch])
            )
            offsets = get_group_offsets(buffer)[:-1]
            last_group = buffer.slice(offsets[-1])
            if offsets[-1]:
                yield record_batch(func(buffer.slice(0, offsets[-1]), offsets), schema)
        if last_group is not None:
            yield record_batch(func(last_group, get_group_offsets(last_group)), schema)

    sorted_df = df.repartition(get_task_count(df), *keys).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.mapInArrow(process_partition, output_ddl)
