"""A per-shard M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search.

Vectors are augmented with one coordinate that gives them all the same norm, and queries with a 0.
The squared distance is then |query|^2 + norm^2 - 2 * score, so the nearest neighbour has the highest
score and the triangle inequality applies. Distances are used only for pruning; results are ranked
by exact integer scores.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_ENTRIES = 64
FAN_OUT = 16
NO_SCORE = -np.iinfo(np.int64).max

# Bounds are widened by this fraction of the vector norms, which far exceeds any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. Leaf entries hold vector ids; routing entries, a page id and covering radius."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def to_metric_space(vectors: np.ndarray, max_sq_norm: int) -> np.ndarray:
    """Append a coordinate to each vector so that its squared norm equals `max_sq_norm`."""
    return np.column_stack([vectors, np.sqrt(max_sq_norm - squared_norms(vectors))])


def inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_sq_norm: int
) -> np.ndarray:
    """Compute exact inner products, using floating point when it cannot lose precision."""
    if int(squared_norms(queries).max(initial=0)) * max_sq_norm < 1 << 106:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def distances(
    query_sq_norms: np.ndarray, max_sq_norm: int, scores: np.ndarray
) -> np.ndarray:
    """Convert inner product scores to distances in the augmented space."""
    return np.sqrt(np.maximum(query_sq_norms + float(max_sq_norm) - 2.0 * scores, 0))


def search_radii(
    query_sq_norms: np.ndarray, max_sq_norm: int, min_scores: np.ndarray
) -> np.ndarray:
    """Return the radius per query that covers all vectors scoring at least its minimum score."""
    margin = _TOLERANCE * (np.sqrt(query_sq_norms) + math.sqrt(max_sq_norm))
    return distances(query_sq_norms, max_sq_norm, min_scores) + margin


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, max_sq_norm: int
) -> dict[int, Page]:
    """Build a balanced tree and return its pages by id. The root is page 0 and has no parent."""
    points = to_metric_space(vectors, max_sq_norm)
    pages = {}

    def distances_to(members: np.ndarray, centre: int | None) -> np.ndarray:
        if centre is None:
            return np.zeros(len(members))
        return np.sqrt(squared_norms(points[members] - points[centre]))

    pending = [(np.arange(len(ids)), None)]
    for page_id, (members, parent) in enumerate(pending):
        if len(members) <= LEAF_ENTRIES:
            entries, targets, radii = members, ids[members], np.zeros(len(members))
        else:
            groups = list(
                _partition_points(points, members, _child_count(len(members)))
            )
            entries = np.array(
                [_nearest_to_centroid(points, group) for group in groups]
            )
            targets = len(pending) + np.arange(len(groups))
            radii = np.array(
                [
                    distances_to(*child).max()
                    for child in zip(groups, entries, strict=True)
                ]
            )
            pending.extend(zip(groups, entries, strict=True))
        is_leaf = entries is members
        pages[page_id] = Page(
            is_leaf, targets, vectors[entries], radii, distances_to(entries, parent)
        )
    return pages


def _child_count(size: int) -> int:
    subtree_capacity = LEAF_ENTRIES
    while subtree_capacity * FAN_OUT < size:
        subtree_capacity *= FAN_OUT
    return math.ceil(size / subtree_capacity)


def _partition_points(
    points: np.ndarray, members: np.ndarray, num_parts: int
) -> Iterator[np.ndarray]:
    """Partition evenly along the axis between two distant pivots. Duplicates may be split up."""
    if num_parts == 1:
        yield members
        return
    subset = points[members]
    pivot_a = subset[squared_norms(subset - subset[0]).argmax()]
    pivot_b = subset[squared_norms(subset - pivot_a).argmax()]
    sorted_members = members[np.argsort(subset @ (pivot_b - pivot_a), kind="stable")]
    split = len(members) * (num_parts // 2) // num_parts
    yield from _partition_points(points, sorted_members[:split], num_parts // 2)
    yield from _partition_points(
        points, sorted_members[split:], num_parts - num_parts // 2
    )


def _nearest_to_centroid(points: np.ndarray, members: np.ndarray) -> int:
    subset = points[members]
    return members[squared_norms(subset - subset.mean(axis=0)).argmin()]


class BestFirstSearch:
    """Best-first top-k search for a batch of queries that share page reads.

    `min_scores` are lower bounds on each query's `k`-th best score, known from results elsewhere.
    Vectors with the same id as the query are excluded.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        max_sq_norm: int,
    ):
        self._ids = ids
        self._queries = queries
        self._longest = max_sq_norm
        self._squares = squared_norms(queries)
        self._floors = min_scores.copy()
        self._radii = search_radii(self._squares, max_sq_norm, min_scores)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.zeros((len(ids), k), np.int64)
        self.computed = 0

    def run(self, pages: Mapping[int, Page]) -> Self:
        """Visit pages in order of their distance lower bound, until none can improve the top k."""
        root_dists = np.zeros(len(self._ids))
        heap = [(0.0, 0, np.arange(len(self._ids)), root_dists, root_dists)]
        while heap:
            _, page_id, query_idx, parent_dists, page_bounds = heapq.heappop(heap)
            page = pages[page_id]
            radii = self._radii[query_idx]
            # Prune entries with the stored parent distances before computing any new distances.
            entry_bounds = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = (entry_bounds <= radii[:, None]) & (page_bounds <= radii)[
                :, None
            ]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            scores = inner_products(
                self._queries[query_idx], page.vectors[entries], self._longest
            )
            self.computed += scores.size
            if page.is_leaf:
                self._offer(query_idx, page.targets[entries], scores)
                continue
            dists = distances(self._squares[query_idx, None], self._longest, scores)
            for entry, entry_dists in zip(entries, dists.T, strict=True):
                bounds = entry_dists - page.radii[entry]
                in_range = bounds <= self._radii[query_idx]
                if in_range.any():
                    state = (
                        query_idx[in_range],
                        entry_dists[in_range],
                        bounds[in_range],
                    )
                    heapq.heappush(
                        heap, (bounds[in_range].min(), page.targets[entry], *state)
                    )
        return self

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = (scores >= self._floors[query_idx, None]) & (
            ids != self._ids[query_idx, None]
        )
        active = is_candidate.any(axis=1)
        query_idx = query_idx[active]
        scores = np.where(is_candidate[active], scores[active], NO_SCORE)
        candidate_ids = np.hstack(
            [self.found[query_idx], np.broadcast_to(ids, scores.shape)]
        )
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.found[query_idx] = np.take_along_axis(candidate_ids, top_k, axis=1)
        min_scores = self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self.scores[query_idx, -1]
        )
        self._radii[query_idx] = search_radii(
            self._squares[query_idx], self._longest, min_scores
        )
