"""Executor-side helpers for `count_pairs`: pack user arrays by tile and count each tile's pairs.

In a large table a user has about one movie per block, so one row per user and tile would cost more
than one row per pair. Instead, each batch of users produces a single compressed row per tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.operators.partitioning import rebatch

PACKED_SETS_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "users": pa.int64(),
        "left_lengths": pa.binary(),
        "left_movies": pa.binary(),
        "right_lengths": pa.binary(),
        "right_movies": pa.binary(),
    }
)

PAIR_COUNTS_SCHEMA = pa.schema(
    {"movie_a": pa.int64(), "movie_b": pa.int64(), "common_users": pa.int64()}
)

# A tile's singletons (pairs with one user) are stored as a few rows of `size` packed integers. Two
# parts hold the left and right movie IDs; the rest hold delta-encoded positions in that ID grid.
SINGLETONS_SCHEMA = pa.schema(
    {"tile": pa.int64(), "part": pa.int64(), "size": pa.int64(), "packed": pa.binary()}
)
_LEFT_IDS, _RIGHT_IDS = -2, -1

_PAIRS_PER_CHUNK = 1_000_000


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that unused high bytes take almost no space."""
    byte_planes = values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack_integers(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(pa.decompress(packed, 8 * count, "zstd"), np.uint8)
    return byte_planes.reshape(8, count).T.copy().view("<i8").ravel()


def _expand_run_indices(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the runs with the given end offsets and lengths."""
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def tile_stride(num_blocks: int) -> int:
    """Return the number of block pairs plus one, so that a tile's shards go to different tasks."""
    return num_blocks * (2 * num_blocks + 1) + 1


def pack_sets(
    sets: pa.RecordBatch, shard_counts: np.ndarray, sharded: bool
) -> Iterator[pa.RecordBatch]:
    """Pack a batch of users' `entries` into one row per tile.

    `sharded` selects either the sharded or the unsharded tiles. `shard_counts` holds the number of
    shards per block. Blocks in its upper half are never paired with each other.
    """
    row_indices = np.repeat(
        np.arange(len(sets)), np.asarray(pc.list_value_length(sets["entries"]))
    )
    blocks, movies = (
        np.asarray(field) for field in pc.list_flatten(sets["entries"]).flatten()
    )
    keys = row_indices * len(shard_counts) + blocks
    movies = movies[np.lexsort((movies, keys))]
    keys, lengths = np.unique(keys, return_counts=True)
    (users, blocks), ends = np.divmod(keys, len(shard_counts)), np.cumsum(lengths)
    user_ends = np.searchsorted(users, users, "right")
    user_hashes = np.asarray(sets["user_hash"])

    def pack_side(indices: np.ndarray) -> list[bytes]:
        return [
            _pack_integers(lengths[indices]),
            _pack_integers(
                movies[_expand_run_indices(ends[indices], lengths[indices])]
            ),
        ]

    for left_block in range(len(shard_counts) // 2):
        block_indices = np.flatnonzero(blocks == left_block)
        run_lengths = user_ends[block_indices] - block_indices
        left = np.repeat(block_indices, run_lengths)
        right = _expand_run_indices(user_ends[block_indices], run_lengths)
        right_blocks = blocks[right]
        num_shards = shard_counts[left_block] * shard_counts[right_blocks]
        shard_ids = user_hashes[users[left]] % num_shards
        tiles = (
            right_blocks * (right_blocks + 1) // 2
            + left_block
            + tile_stride(len(shard_counts) // 2) * shard_ids
        )
        selected = np.flatnonzero(
            ((num_shards > 1) == sharded) & ((left != right) | (lengths[left] > 1))
        )
        if not len(selected):
            continue
        selected, rows = selected[np.argsort(tiles[selected], kind="stable")], []
        for group in np.split(selected, np.flatnonzero(np.diff(tiles[selected])) + 1):
            packed_right = (
                [None, None]
                if right_blocks[group[0]] == left_block
                else pack_side(right[group])
            )
            rows.append(
                [tiles[group[0]], len(group), *pack_side(left[group]), *packed_right]
            )
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=PACKED_SETS_SCHEMA
        )


def _unpack_side(
    packed_sets: pa.Table, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack one side into its distinct movie IDs, dictionary codes and array lengths."""
    lengths, movies = [], []
    for num_users, packed_lengths, packed_movies in zip(
        packed_sets["users"],
        packed_sets[f"{side}_lengths"],
        packed_sets[f"{side}_movies"],
    ):
        lengths.append(
            _unpack_integers(packed_lengths.as_py(), num_users.as_py()).astype(np.int32)
        )
        movies.append(_unpack_integers(packed_movies.as_py(), int(lengths[-1].sum())))
    encoded_chunks = pa.chunked_array(movies).dictionary_encode().chunks
    codes = np.concatenate([chunk.indices for chunk in encoded_chunks])
    return np.asarray(encoded_chunks[-1].dictionary), codes, np.concatenate(lengths)


def _build_pair_counts(
    keys: np.ndarray, counts: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> pa.Table:
    left_codes, right_codes = np.divmod(keys, len(right_ids))
    left_movies = left_ids[left_codes]
    right_movies = right_ids[right_codes]
    return pa.table(
        [
            np.minimum(left_movies, right_movies),
            np.maximum(left_movies, right_movies),
            counts,
        ],
        schema=PAIR_COUNTS_SCHEMA,
    )


def count_tile_pairs(
    packed_sets: pa.Table, min_count: int, pack_singletons: bool = False
) -> pa.Table:
    """Count a tile's movie pairs in chunks and return those with at least `min_count` users.

    With `pack_singletons`, pairs with one user are returned as `SINGLETONS_SCHEMA` rows instead.
    """

    def pack_part(part_id: int, values: np.ndarray) -> pa.Table:
        row = (
            packed_sets["tile"][0].as_py(),
            part_id,
            len(values),
            _pack_integers(values),
        )
        return pa.table([[value] for value in row], schema=SINGLETONS_SCHEMA)

    left_ids, left_codes, left_lengths = _unpack_side(packed_sets, "left")
    # Each left element is paired with a run of right elements: the user's whole right array or,
    # when a block is paired with itself, the elements after it in the same sorted array.
    if packed_sets["right_movies"][0].is_valid:
        right_ids, right_codes, right_lengths = _unpack_side(packed_sets, "right")
        ends = np.repeat(np.cumsum(right_lengths), left_lengths)
        run_lengths = np.repeat(right_lengths, left_lengths)
    else:
        right_ids, right_codes = left_ids, left_codes
        ends = np.repeat(np.cumsum(left_lengths), left_lengths)
        run_lengths = ends - np.arange(1, len(left_codes) + 1)
    num_chunks = int(run_lengths.sum()) // _PAIRS_PER_CHUNK + 1
    results = []
    chunk_ids = left_codes % num_chunks
    for chunk_id in range(num_chunks):
        indices = np.flatnonzero(chunk_ids == chunk_id)
        keys = np.repeat(
            left_codes[indices].astype(np.int64) * len(right_ids), run_lengths[indices]
        )
        keys, counts = np.unique(
            keys
            + right_codes[_expand_run_indices(ends[indices], run_lengths[indices])],
            return_counts=True,
        )
        is_frequent = counts >= min_count
        if pack_singletons:
            results.append(pack_part(chunk_id, np.diff(keys[counts == 1], prepend=0)))
            is_frequent &= counts > 1
        results.append(
            _build_pair_counts(
                keys[is_frequent], counts[is_frequent], left_ids, right_ids
            )
        )
    if pack_singletons:
        results += [pack_part(_LEFT_IDS, left_ids), pack_part(_RIGHT_IDS, right_ids)]
    return pa.concat_tables(
        [PAIR_COUNTS_SCHEMA.empty_table(), *results], promote_options="default"
    )


def with_sizes(counts: pa.Table, sizes: pa.Table) -> pa.Table:
    """Add `size_a` and `size_b` by looking up both movies of each pair in `sizes`."""
    for side in "ab":
        indices = pc.index_in(
            counts[f"movie_{side}"], sizes["movie_id"].combine_chunks()
        )
        counts = counts.append_column(f"size_{side}", sizes["size"].take(indices))
    return counts


def unpack_singletons(
    singletons: pa.Table, requested_pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the tile's singleton pairs that match `requested_pairs`, without duplicates.

    A request with a null `movie_b` flags its `movie_a`; pairs of two flagged movies also match.
    """
    if not len(singletons):
        return
    parts = singletons.sort_by("part").to_pylist()
    left_ids, right_ids = (
        _unpack_integers(part["packed"], part["size"]) for part in parts[:2]
    )
    keys = np.concatenate(
        [_unpack_integers(part["packed"], part["size"]).cumsum() for part in parts[2:]]
    )
    keys.sort()
    is_requested = np.zeros(len(keys), bool)
    flagged_ids = [left_ids[:0]]
    for batch in rebatch(requested_pairs, _PAIRS_PER_CHUNK):
        flagged_ids.append(
            np.asarray(batch["movie_a"].filter(batch["movie_b"].is_null()))
        )
        for left_col, right_col in (("movie_a", "movie_b"), ("movie_b", "movie_a")):
            left_codes = pc.index_in(batch[left_col], pa.array(left_ids)).cast("int64")
            right_codes = pc.index_in(batch[right_col], pa.array(right_ids))
            requested_keys = np.sort(
                pc.add(pc.multiply(left_codes, len(right_ids)), right_codes).drop_null()
            )
            positions = keys.searchsorted(requested_keys)
            is_requested[
                positions[keys.searchsorted(requested_keys, "right") > positions]
            ] = True
    left_flagged, right_flagged = (
        np.isin(ids, np.concatenate(flagged_ids)) for ids in (left_ids, right_ids)
    )
    for start in range(0, len(keys), _PAIRS_PER_CHUNK):
        chunk_keys, mask = (
            values[start : start + _PAIRS_PER_CHUNK] for values in (keys, is_requested)
        )
        if left_flagged.any():
            left_codes, right_codes = np.divmod(chunk_keys, len(right_ids))
            mask = mask | (left_flagged[left_codes] & right_flagged[right_codes])
        yield from _build_pair_counts(
            chunk_keys[mask], np.ones_like(chunk_keys[mask]), left_ids, right_ids
        ).to_batches()
