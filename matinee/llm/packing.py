"""Pack documents into training sequences using minimum bin slack bin packing.

A document is split only if it exceeds the sequence capacity. Chunks of equal length are
interchangeable, so packing is planned from the length histogram, whose size is bounded by the
capacity regardless of corpus size. Each chunk is then assigned a slot by its global rank.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.stages import store
from matinee.llm.tokenizing import ID_TYPE, token_count
from matinee.operators.ordering import with_global_row_number
from matinee.operators.partitioning import collect_bounded
from matinee.sources.tables import create_small_dataframe

CAPACITY = 2048

_SLOTS_SCHEMA = "length bigint, low bigint, high bigint, copies bigint, sequence bigint, begin bigint"


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by `repeats` sequences, with `copies[length]` chunks of each length."""

    copies: dict[int, int]
    repeats: int


def split_into_chunks(
    encoded: DataFrame, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Append `end_id` to each row's `token_ids` and split into chunks of at most `capacity` ids.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and the chunk's `token_ids`. Empty or null
    `token_ids` yield one chunk of length 1. Duplicate rows and null ids get no special handling.
    """
    ids = F.concat(
        F.coalesce("token_ids", F.lit(b"")), F.lit(_token_id_to_bytes(end_id))
    )
    terminated = encoded.select("doc_id", ids.alias("ids")).withColumn(
        "doc_tokens", token_count("ids")
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("doc_tokens") - 1, F.lit(capacity)
    )
    first_byte = (F.col("start") * ID_TYPE.itemsize + 1).cast("int")
    return terminated.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).alias("length"),
        "doc_tokens",
        F.substring("ids", first_byte, capacity * ID_TYPE.itemsize).alias("token_ids"),
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset`, replacing those columns if they exist.

    Sequences are numbered from 0 and have no gaps. Chunks of equal `length` are assigned in order
    of `doc_id` and `start`. Empty input produces no sequences.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    stored = store(unassigned.select(F.struct("*").alias("piece")), "pieces")
    length_counts = stored.groupBy("piece.length").count()
    histogram = dict(collect_bounded(length_counts, capacity, "lengths of pieces"))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"a piece must have from 1 to {capacity} ids")
    slots = create_small_dataframe(
        chunks.sparkSession, _iter_slots(histogram, capacity), _SLOTS_SCHEMA
    )
    ranked = with_global_row_number(
        stored, ["piece.length", "piece.doc_id", "piece.start"]
    )
    rank, length = F.col("number"), F.col("length")
    join_condition = (
        (F.col("piece.length") == length)
        & (rank >= F.col("low"))
        & (rank < F.col("high"))
    )
    return ranked.join(F.broadcast(slots), join_condition).select(
        "piece.*",
        F.expr("sequence + (number - low) div copies").alias("sequence_id"),
        (F.col("begin") + (rank - F.col("low")) % F.col("copies") * length).alias(
            "offset"
        ),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate chunks into rows of `sequence_id`, `n_tokens`, chunk `lengths` and `token_ids`.

    Each sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    grouped = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.substring(
        F.lit(_token_id_to_bytes(pad_id) * capacity),
        1,
        (pad_length * ID_TYPE.itemsize).cast("int"),
    )
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    lengths = F.col("pieces.length").alias("lengths")
    return grouped.select(
        "sequence_id", "n_tokens", lengths, F.concat(ids, padding).alias("token_ids")
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns built around the longest remaining chunk, each repeated as often as possible.

    After each pattern, one of its lengths has fewer chunks remaining than the pattern needs, and
    fewer than half as many as before. So there are at most `capacity * (log2(capacity) + 2)` patterns.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining:
        longest = next(iter(remaining))
        copies = closest_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        copies[longest] += 1
        repeats = min(remaining[length] // count for length, count in copies.items())
        yield PackingPattern(dict(sorted(copies.items(), reverse=True)), repeats)
        for length, count in copies.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def closest_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Return the multiset of lengths whose sum is closest to `target` without exceeding it.

    Uses a bitset in which bit `s` is set if the sum `s` is reachable. Lengths are added in input
    order, in batches of 1, 2, 4... copies, until `target` is reachable. Passing the longest first
    saves the short chunks for gaps that only they can fill.
    """
    reachable, mask = 1, (2 << target) - 1
    history: list[tuple[int, int, int]] = []
    for length, count in available.items():
        usable = min(count, target // length)
        batch_size = 1
        while usable:
            batch_size = min(batch_size, usable)
            history.append((reachable, length, batch_size))
            reachable |= reachable << length * batch_size & mask
            usable = usable - batch_size
            batch_size = 2 * batch_size
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, batch_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def _iter_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping ranges of chunk ranks (by ascending length) to slots in each pattern."""
    next_rank, running_total = {}, 0
    for length in sorted(histogram):
        next_rank[length], running_total = (
            running_total,
            running_total + histogram[length],
        )
    sequence_id = 0
    for pattern in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in pattern.copies.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += pattern.repeats


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_TYPE.itemsize, "little")
