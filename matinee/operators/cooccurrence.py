"""Exact movie co-occurrence counts, without sampling or dropping heavy users.

Movies are hash-partitioned into blocks, splitting each user's movie set into short arrays. A *tile*
is a pair of blocks and receives both arrays from each user with movies in both. Each tile's pairs
are counted in memory and only qualifying totals are emitted, so per-user pairs are never exploded
into rows. The block count scales with the workload, which spreads heavy users across all tiles.
Tiles containing a hot movie are further sharded by user.

`entries` must hold distinct (`user_id`, `movie_id`) pairs. It is read twice, so it should be
materialized.
"""

import math
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matinee.operators.lookups import attach
from matinee.operators.pair_tiles import (
    PAIR_COUNTS_SCHEMA,
    PACKED_SETS_SCHEMA,
    SINGLETONS_SCHEMA,
    count_tile_pairs,
    pack_sets,
    tile_stride,
    unpack_singletons,
    with_sizes,
)
from matinee.operators.partitioning import (
    group_by_tile,
    stream_by_tile,
    get_task_count,
    compute_tile_count,
)
from matinee.sources.scratch import materialize

PAIRS_PER_TILE = 12_000_000
MOVIE_PAIR_KEYS = ["movie_a", "movie_b"]
PACKED_SINGLETONS_SCHEMA = (
    "tile bigint, part bigint, size bigint, packed binary, blocks int"
)

# Maximum number of heavy users handled separately. Each movie carries an array of its heavy users,
# so the number must be bounded; any beyond the limit go through regular pair counting.
MAX_HEAVY_USERS = 256

_MIN_PAIRS_PER_TILE = 200_000
_MAX_ARRAY_LENGTH = 65_536
_MIN_HEAVY_USER_MOVIES = 256


class Workload(NamedTuple):
    """The estimated total number of pairs, and the movie count of each of the most active users."""

    pairs: float
    busiest: dict[int, int]


def _ensure_counted_column(entries: DataFrame) -> DataFrame:
    return (
        entries
        if "counted" in entries.columns
        else entries.withColumn("counted", F.lit(False))
    )


def measure_workload(entries: DataFrame) -> Workload:
    """Estimate the workload of running `count_pairs` on `entries`."""
    size = F.col("size").cast("double")
    counted = F.col("counted").cast("double")
    user_counts = (
        _ensure_counted_column(entries)
        .groupBy("user_id")
        .agg(F.count("*").alias("size"), F.count_if("counted").alias("counted"))
    )
    total_pairs = (
        user_counts.agg(F.sum(size * size - counted * counted) / 2)
        .scalar()
        .alias("pairs")
    )
    rows = (
        user_counts.orderBy(F.desc("size"), "user_id")
        .limit(MAX_HEAVY_USERS)
        .select("*", total_pairs)
        .collect()
    )
    return Workload(
        rows[0].pairs if rows else 0, {row.user_id: row.size for row in rows}
    )


def _block_id(movie: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(movie).cast("bigint")), F.lit(num_blocks))


def _tile_id(block_a: Column, block_b: Column) -> Column:
    low = F.least(block_a, block_b)
    high = F.greatest(block_a, block_b)
    return (F.shiftright(high * (high + 1), 1) + low).alias("tile")


def _replicate_to_tiles(movies: DataFrame, num_blocks: int) -> DataFrame:
    """Replicate each movie's row to every `tile` that contains its block."""
    replicated = movies.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return replicated.select(
        *movies.columns, _tile_id(_block_id("movie_id", num_blocks), F.col("other"))
    )


def _compute_shard_counts(entries: DataFrame, num_blocks: int) -> list[int]:
    """Return each block's shard count, chosen to keep shards within twice the mean block size."""
    if num_blocks <= 2:
        return [1] * 2 * num_blocks
    block_sizes = np.zeros((2, num_blocks))
    for block, row_count in entries.groupBy("block").count().collect():
        block_sizes[divmod(block, num_blocks)] = row_count
    max_shard_sizes = np.maximum(2 * block_sizes.mean(axis=1, keepdims=True), 1)
    return (
        np.maximum(np.ceil(block_sizes / max_shard_sizes), 1)
        .astype(int)
        .ravel()
        .tolist()
    )


def count_pairs(
    entries: DataFrame,
    min_common: int = 1,
    workload: Workload | None = None,
    pairs_per_tile: int = PAIRS_PER_TILE,
    pack_singles: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Count `common_users` per pair (`movie_a` < `movie_b`), keeping counts >= `min_common`.

    For incremental updates, `entries` may have a boolean `counted` column; pairs whose entries are
    both already counted are skipped. The result then holds deltas, possibly several per pair, and
    `min_common` must be 1.

    Most pairs are singletons, with one common user. `pack_singles` encodes nearly all of these in
    about two bytes each, in rows that populate only the `PACKED_SINGLETONS_SCHEMA` columns. Use
    `lookup_singleton_pairs` to query them.

    If `sizes` provides a `size` for every `movie_id`, `size_a` and `size_b` are joined within each
    tile.
    """
    workload = workload or measure_workload(entries)
    num_tiles = compute_tile_count(
        entries, workload.pairs, _MIN_PAIRS_PER_TILE, pairs_per_tile
    )
    max_user_movies = max(workload.busiest.values(), default=0)
    num_blocks = math.ceil(
        max(math.sqrt(2 * num_tiles), max_user_movies / _MAX_ARRAY_LENGTH)
    )

    # Already counted entries use a separate, higher block range. Two such blocks never form a tile.
    block = (
        _block_id("movie_id", num_blocks) + F.col("counted").cast("int") * num_blocks
    )
    entries = (
        _ensure_counted_column(entries)
        .select("user_id", "movie_id", "counted")
        .dropna()
    )
    shard_counts = np.array(
        _compute_shard_counts(entries.withColumn("block", block), num_blocks)
    )
    entry = F.struct(
        block.alias("block"), F.col("movie_id").cast("bigint").alias("movie_id")
    )
    user_sets = (
        entries.repartition(min(num_tiles, get_task_count(entries)), "user_id")
        .groupBy("user_id")
        .agg(F.collect_list(entry).alias("entries"))
        .select(F.xxhash64("user_id").alias("user_hash"), "entries")
    )

    def count_by_tile(sharded: bool, min_count: int, pack: bool = False) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pack_sets(batch, shard_counts, sharded)

        def count_tile(tile_sets: pa.Table) -> pa.Table:
            return count_tile_pairs(tile_sets, min_count, pack)

        def count_tile_with_sizes(tile_sets: pa.Table, movies: pa.Table) -> pa.Table:
            return with_sizes(
                count_tile(tile_sets) if len(tile_sets) else arrow_schema.empty_table(),
                movies,
            )

        arrow_schema = (
            pa.unify_schemas([PAIR_COUNTS_SCHEMA, SINGLETONS_SCHEMA])
            if pack
            else PAIR_COUNTS_SCHEMA
        )
        packed_sets = user_sets.mapInArrow(
            pack_batches, from_arrow_schema(PACKED_SETS_SCHEMA)
        )
        schema = from_arrow_schema(arrow_schema)
        grouped = group_by_tile(packed_sets, tile_stride(num_blocks))
        if sizes is None or sharded:
            counts = grouped.applyInArrow(count_tile, schema)
        else:
            grouped = grouped.cogroup(
                group_by_tile(
                    _replicate_to_tiles(sizes, num_blocks), tile_stride(num_blocks)
                )
            )
            schema = schema.add("size_a", "long").add("size_b", "long")
            counts = grouped.applyInArrow(count_tile_with_sizes, schema)
        return counts.withColumn("blocks", F.lit(num_blocks)) if pack else counts

    unsharded_counts = count_by_tile(
        sharded=False, min_count=min_common, pack=pack_singles
    )
    if shard_counts.max() == 1:
        return unsharded_counts
    by_pair = count_by_tile(sharded=True, min_count=1).groupBy(*MOVIE_PAIR_KEYS)
    merged_counts = by_pair.agg(F.sum("common_users").alias("common_users"))
    merged_counts = merged_counts.where(F.col("common_users") >= min_common)
    if sizes is not None:
        merged_counts = join_both_movies(merged_counts, sizes, entries)
    return unsharded_counts.unionByName(merged_counts, allowMissingColumns=True)


def lookup_singleton_pairs(
    packed: DataFrame, pairs: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return counts for the packed singletons that are in `pairs` or have both ids in `movies`."""
    packed = packed.where(F.col("tile").isNotNull())
    (num_blocks,) = packed.select("blocks").first() or (1,)
    movie_keys = _replicate_to_tiles(movies.select("movie_id"), num_blocks).toDF(
        "movie_a", "tile"
    )
    lookup_keys = pairs.select(
        *MOVIE_PAIR_KEYS,
        _tile_id(*(_block_id(key, num_blocks) for key in MOVIE_PAIR_KEYS)),
    )
    lookup_keys = lookup_keys.unionByName(movie_keys, allowMissingColumns=True)
    num_tiles = num_blocks * (num_blocks + 1) // 2
    return stream_by_tile(
        packed,
        lookup_keys,
        num_tiles,
        unpack_singletons,
        from_arrow_schema(PAIR_COUNTS_SCHEMA),
    )


def join_both_movies(
    pairs: DataFrame, movie_lookup: DataFrame, entries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by `movie_id` to both sides of each pair, with suffixes `_a` and `_b`.

    A popular movie pairs with most of the catalogue, so movie ids that are hot keys in `entries`
    are salted.
    """
    value_cols = [name for name in movie_lookup.columns if name != "movie_id"]
    tables = {}
    for side in "ab":
        renames = {
            "movie_id": f"movie_{side}",
            **{name: f"{name}_{side}" for name in value_cols},
        }
        tables[f"movie_{side}"] = movie_lookup.withColumnsRenamed(renames)
    return attach(
        pairs,
        how,
        entries.select("movie_id", "movie_id").toDF(*MOVIE_PAIR_KEYS),
        **tables,
    )


def count_common_voters(prefix: str) -> Column:
    """Count the users in both `<prefix>_a` and `<prefix>_b`, treating a null array as empty."""
    return F.coalesce(
        F.array_size(F.array_intersect(f"{prefix}_a", f"{prefix}_b")), F.lit(0)
    )


def build_candidate_pairs(
    regular_counts: DataFrame,
    heavy_entries: DataFrame,
    entries: DataFrame,
    min_common: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Build candidate pairs from regular users' pair counts and heavy users' entries.

    Each pair gets `voters_a` and `voters_b`, the heavy users of each movie, plus any per-movie
    `extra_aggs`. A pair with no regular users needs `min_common` heavy users on both movies, so
    only those movies are paired. Its regular-user counts are filled with 0.
    """
    voters = heavy_entries.groupBy("movie_id").agg(
        F.collect_list("user_id").alias("voters"), *extra_aggs
    )
    voters = materialize(voters, "voters")
    eligible_movies = voters.where(F.size("voters") >= min_common)
    heavy_pairs = count_pairs(
        eligible_movies.select(F.explode("voters").alias("user_id"), "movie_id"),
        min_common,
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in regular_counts.columns
        if name not in MOVIE_PAIR_KEYS
    ]
    candidates = regular_counts.unionByName(
        heavy_pairs.select(*MOVIE_PAIR_KEYS), allowMissingColumns=True
    ).fillna(0)
    return join_both_movies(
        candidates.groupBy(*MOVIE_PAIR_KEYS).agg(*sum_exprs), voters, entries, "left"
    )


def _find_heavy_users(workload: Workload) -> Collection[int]:
    """Return the top k users who dominate the workload.

    Picks the largest k for which k times the k-th user's pair count exceeds the total pair count
    of the remaining users. Each must also have at least `_MIN_HEAVY_USER_MOVIES` movies.
    """
    users = list(workload.busiest)
    sizes = np.array(list(workload.busiest.values()), float)
    pair_counts = sizes**2 / 2
    is_dominant = pair_counts * np.arange(
        1, len(pair_counts) + 1
    ) > workload.pairs - np.cumsum(pair_counts)
    return users[
        : np.flatnonzero(is_dominant & (sizes >= _MIN_HEAVY_USER_MOVIES)).max(
            initial=-1
        )
        + 1
    ]


def count_frequent_pairs(
    entries: DataFrame,
    min_common: int = 2,
    pairs_per_tile: int = PAIRS_PER_TILE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Count pairs like `count_pairs`, without enumerating every pair of each heavy user.

    Heavy users are added to the regular users' pair counts through a lookup on both movies. Pairs
    shared only by heavy users are found from the intersections of their movie sets.
    """
    workload = measure_workload(entries)
    if min_common < 2 or not (heavy_users := _find_heavy_users(workload)):
        return count_pairs(entries, min_common, workload, pairs_per_tile, sizes=sizes)
    is_heavy = F.col("user_id").isin(heavy_users)
    min_regular_users = max(1, min_common - len(heavy_users))
    regular_counts = count_pairs(
        entries.where(~is_heavy), min_regular_users, pairs_per_tile=pairs_per_tile
    )
    common_users = (F.col("common_users") + count_common_voters("voters")).alias(
        "common_users"
    )
    pairs = build_candidate_pairs(
        regular_counts, entries.where(is_heavy), entries, min_common
    )
    pairs = pairs.select(*MOVIE_PAIR_KEYS, common_users).where(
        F.col("common_users") >= min_common
    )
    return pairs if sizes is None else join_both_movies(pairs, sizes, entries)
