"""Batched shuffle of integer columns, for jobs with several entries per word of the corpus.

With one row per entry, row overhead would dominate the computation. Instead, all entries from one
block or shard to another are batched into one compressed row, a message, and Spark shuffles and
groups the messages.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.ragged import run_offsets

Columns = Sequence[np.ndarray]

MESSAGE_SCHEMA = "address bigint, sender bigint, entries binary"

# With more destinations than this, messages would be too small, so routing uses multiple shuffles.
FAN_OUT = 512

# Payload header: the column and row counts, then each column's minimum value and width in bytes.
_SHAPE, _RANGE = "<BI", "<qB"
_SHAPE_BYTES = struct.calcsize(_SHAPE)
_RANGE_BYTES = struct.calcsize(_RANGE)


def serialize_columns(
    columns: Columns, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Serialize equal-length columns of non-negative integers, compressing by byte plane."""
    stream = (compressor or zstandard.ZstdCompressor(1)).compressobj()
    header = [struct.pack(_SHAPE, len(columns), len(columns[0]))]
    body = []
    for column in columns:
        low, high = (int(column.min()), int(column.max())) if len(column) else (0, 0)
        width = ((high - low).bit_length() + 7) // 8
        header.append(struct.pack(_RANGE, low, width))
        if width:
            column_bytes = (column - low).astype("<i8", copy=False).view(np.uint8)
            for byte_idx in range(width):
                body.append(
                    stream.compress(np.ascontiguousarray(column_bytes[byte_idx::8]))
                )
                body.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*header, *body, stream.flush()])


def deserialize_columns(*payloads: bytes) -> np.ndarray:
    """Deserialize and concatenate one or more payloads into a matrix with one row per column."""
    shapes = [struct.unpack_from(_SHAPE, payload) for payload in payloads]
    result = np.zeros((shapes[0][0], sum(length for _, length in shapes)), "<i8")
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    for payload, (num_columns, length) in zip(payloads, shapes, strict=True):
        body_start = _SHAPE_BYTES + num_columns * _RANGE_BYTES
        body = np.frombuffer(
            decompressor.decompressobj().decompress(payload[body_start:]), np.uint8
        )
        headers = struct.iter_unpack(_RANGE, payload[_SHAPE_BYTES:body_start])
        for column, (low, width) in zip(
            result[:, offset : offset + length], headers, strict=True
        ):
            column_bytes = column.view(np.uint8)
            for byte_idx in range(width):
                column_bytes[byte_idx::8], body = body[:length], body[length:]
            if low:
                column += low
        offset += length
    return result


def decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's sender and the data columns, ordered by sender and then send order."""
    _, senders, *_ = entries = _open(messages)
    return senders, entries[2:]


def _open(messages: pa.Table) -> np.ndarray:
    return deserialize_columns(*messages.sort_by("sender")["entries"].to_pylist())


def _split(entries: Columns, span: int, sender: int) -> pa.Table:
    """Build one message per range of `span` addresses. Column 0 must hold the sorted addresses."""
    offsets = run_offsets(entries[0] // span if span > 1 else entries[0])
    compressor = zstandard.ZstdCompressor(1)
    payloads = [
        serialize_columns([column[start:stop] for column in entries], compressor)
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    return pa.table(
        {
            "address": pa.array(entries[0][offsets[:-1]] // span, pa.int64()),
            "sender": np.full(len(payloads), sender),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


@dataclass(frozen=True)
class MessageRouter:
    """Routes entries to `count` destination blocks or shards, numbered from 0."""

    count: int
    fan_out: int = FAN_OUT

    @property
    def _shuffles(self) -> int:
        return max(1, math.ceil(math.log(self.count, self.fan_out)))

    @property
    def _fan(self) -> int:
        return math.ceil(self.count ** (1 / self._shuffles))

    def send(self, sender: int, addresses: np.ndarray, columns: Columns) -> pa.Table:
        """Batch entries into messages. The entries must be sorted by address."""
        entries = [addresses, np.full(len(addresses), sender), *columns]
        return _split(entries, self._fan ** (self._shuffles - 1), sender)

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Apply any intermediate shuffles so that `address` is each message's final destination."""
        fan_out = self._fan
        for hops_left in reversed(range(self._shuffles - 1)):
            pooled = messages.withColumn("pool", F.expr(f"sender div {fan_out}"))
            messages = pooled.groupBy("address", "pool").applyInArrow(
                _make_reroute_fn(fan_out**hops_left), MESSAGE_SCHEMA
            )
        return messages


def _make_reroute_fn(span: int) -> Callable[[pa.Table], pa.Table]:
    def merge_and_split(messages: pa.Table) -> pa.Table:
        entries = _open(messages)
        sorted_entries = entries[:, np.argsort(entries[0], kind="stable")]
        return _split(sorted_entries, span, messages["pool"][0].as_py())

    return merge_and_split


def map_pages(
    pages: DataFrame, map_fn: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply `map_fn` to each row (a whole block or shard), producing rows with the given schema."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from map_fn(
                    single_row_to_dict(batch.slice(index, 1))
                ).to_batches()

    return pages.mapInArrow(map_batches, schema)


def single_row_to_dict(page: pa.Table | pa.RecordBatch) -> dict:
    """Convert a single-row table or record batch to a dict."""
    (row,) = page.to_pylist()
    return row
