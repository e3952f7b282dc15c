"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over word shingles.

Each text has one label per tree: eight one-byte MinHash digits packed into a 64-bit integer. The
sorted labels form the leaves of a prefix trie, in which texts share a node if their labels match
in the first `depth` digits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.llm.batches import split_by_size
from matinee.llm.ragged import lengths_to_offsets, concat_ranges
from matinee.llm.words import Words, mix64, rolling_hashes

MAX_DEPTH = 8
DIGIT_BITS = 8

_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters: the shingle size in words and the number of trees."""

    shingle_words: int = 5
    trees: int = 48

    def recall(self, similarity: float, depth: int) -> float:
        """Return a lower bound on the probability that a pair collides at `depth` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, similarity: float, min_recall: float) -> int:
        """Return the maximum depth that meets `min_recall`. At depth 0, all texts collide."""
        return max(
            depth
            for depth in range(MAX_DEPTH + 1)
            if self.recall(similarity, depth) >= min_recall
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. A very short text yields one shingle."""
        words = Words.of(texts)
        counts = np.maximum(words.counts - self.shingle_words + 1, 1)
        widths = np.repeat(np.minimum(words.counts, self.shingle_words), counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        return rolling_hashes(words.hashes(), starts, widths), lengths_to_offsets(
            counts
        )

    def labels(self, texts: pa.Array) -> np.ndarray:
        """Return the MinHash label matrix, with one row per text and one column per tree."""
        hashes, offsets = self.shingles(texts)
        values = (hashes >> 32).astype(np.uint32)
        seeds = mix64(np.arange(1, self.trees * MAX_DEPTH + 1, dtype=np.uint64))
        min_hashes = np.empty((len(texts), len(seeds)), np.uint64)
        permuted = np.empty_like(values)
        for digit, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[:, digit] = np.minimum.reduceat(permuted, offsets[:-1])
        return mix64(min_hashes + seeds).astype(np.uint8).view(np.int64)


def prefix_mask(depth: int) -> int:
    """Return the signed bitmask that selects the first `depth` digits of a label."""
    return -1 << DIGIT_BITS * (MAX_DEPTH - depth) if depth else 0


def iter_first_collisions(
    labels: np.ndarray,
    tree_ids: np.ndarray,
    depth: int,
    prev_depth: int | None,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs that collide for the first time.

    Row `i` shares a node of tree `tree_ids[i]` with rows `starts[i]:stops[i]`. The depth decreases
    in all trees together, so a pair has already collided if it matches at `prev_depth` in any
    tree, or at `depth` in an earlier tree. Each candidate pair is therefore verified once, without
    materialising a table of pairs to deduplicate.
    """
    is_earlier = np.arange(labels.shape[1])[:, None] < tree_ids
    prefixes = labels.T & np.where(
        is_earlier, prefix_mask(depth), prefix_mask(prev_depth or 0)
    )
    if prev_depth is None:
        prefixes = np.where(is_earlier, prefixes, np.arange(len(tree_ids)))
    prefixes = np.ascontiguousarray(prefixes)
    counts = np.maximum(stops - starts, 0)
    for first, last in split_by_size(counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(first, last), counts[first:last])
        right = concat_ranges(starts[first:last], counts[first:last])
        for tree_prefixes in prefixes:
            unseen = np.flatnonzero(tree_prefixes[left] != tree_prefixes[right])
            left, right = left[unseen], right[unseen]
        yield left, right
