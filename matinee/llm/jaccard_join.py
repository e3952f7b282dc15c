"""Jaccard similarity self-join on the word shingles of documents, using an LSH forest.

Exact duplicates are removed first. Texts whose full labels collide in any tree are verified
exactly. The label prefix is then shortened and the new candidate pairs are verified, until pairs
at the lowest similarity found so far would be detected with the target recall.

Candidate pairs are never materialized as rows. Each node is split into bounded cells (pairs of
chunks) and tiles (pairs of slices). A tile returns one row per text, with its link count and the
smallest id reachable through those links.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import (
    select_id_and_text,
    map_batches,
    map_groups,
    restore_columns,
    nest_other_columns,
)
from matinee.llm.components import connected_components
from matinee.llm.lsh_forest import (
    MAX_DEPTH,
    LSHForest,
    iter_first_collisions,
    prefix_mask,
)
from matinee.llm.ragged import (
    list_sums,
    matrix_to_list_array,
    parent_indices,
    list_array_to_matrix,
    run_offsets,
)
from matinee.llm.stages import Stage, store
from matinee.operators.lookups import attach

THRESHOLD = 0.8
TARGET_RECALL = 0.999999

_CELL_KEYS = ("tree", "node", "low_chunk", "high_chunk")
_TILE_KEYS = (*_CELL_KEYS, "low_slice", "high_slice")
_SIGNATURES_SCHEMA = "doc_id bigint, digest binary, bytes int, labels array<bigint>"
_TILE_ASSIGNMENTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*_TILE_KEYS, "slice", "text_id")
)
_LINKS_SCHEMA = (
    "text_id bigint, node bigint, lower bigint, links bigint, weakest double"
)

_TEXTS_PER_SLICE = 1024
_MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds in memory at once. They do not affect results."""

    chunk_texts: int = 4096
    slice_bytes: int = 2 << 20


def cluster_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
    forest: LSHForest = LSHForest(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `class_id` and `n_links` per row.

    Two rows are linked if the Jaccard similarity of their shingles is at least `threshold`.
    `n_links` counts the other rows that a row is linked to, including exact duplicates and repeated
    rows. `class_id` is the smallest id in the row's connected component. Texts with no words,
    including nulls, are treated as identical. Rows that share an id belong to the same cluster.
    A row with a null id has a null `class_id` and no links.
    """
    rows = select_id_and_text(docs).withColumn("digest", _digest(F.col("text")))
    rows_with_id = rows.filter(F.col("doc_id").isNotNull())
    with Stage(docs.sparkSession, "classes") as stage:
        texts = _distinct_texts(rows_with_id, forest)
        clusters = _assign_clusters(
            texts, _links(texts, rows, _Level(forest, limits, threshold), recall)
        )
        members = attach(
            store(rows_with_id.select("doc_id", "digest"), "digests"), digest=clusters
        )
        null_id_rows = rows.filter(F.col("doc_id").isNull()).select(
            "doc_id", "doc_id", F.lit(0)
        )
        return stage.keep(
            members.select("doc_id", "class_id", "n_links").union(null_id_rows)
        )


def deduplicate_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    representatives = cluster_documents(docs, threshold).filter(
        F.col("doc_id") == F.col("class_id")
    )
    rows = nest_other_columns(docs)
    first_row = F.min_by(F.struct("text", "others"), F.coalesce("text", F.lit("")))
    deduplicated = (
        rows.join(representatives, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row.alias("row"))
    )
    null_id_rows = rows.filter(F.col("doc_id").isNull())
    return restore_columns(
        deduplicated.select("doc_id", "row.*").union(null_id_rows), docs.columns
    )


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _distinct_texts(rows: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one row per distinct text, with its `labels`, smallest `doc_id` and `copies` count."""

    def compute_signatures(batch: pa.RecordBatch) -> list:
        labels = matrix_to_list_array(forest.labels(batch["text"]))
        return [batch["doc_id"], batch["digest"], batch["bytes"], labels]

    signatures = map_batches(
        rows.withColumn("bytes", F.octet_length("text")),
        compute_signatures,
        _SIGNATURES_SCHEMA,
    )
    texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("bytes", "labels")),
    )
    return store(texts.withColumn("text_id", F.monotonically_increasing_id()), "texts")


def _links(
    texts: DataFrame, rows: DataFrame, level: "_Level", recall: float
) -> DataFrame:
    """Verify candidate pairs at decreasing trie depths, starting from the leaves.

    Stops once the target recall is met for the lowest link similarity found.
    """
    forest = level.forest
    min_depth = level.forest.depth_for(level.threshold, recall)
    min_depth_leaves = _colliding_leaves(texts, min_depth)
    candidates = _candidate_texts(texts, rows, min_depth_leaves)
    links_by_level = []
    min_similarities = []
    visited = None
    while True:
        leaves = (
            min_depth_leaves
            if level.depth == min_depth
            else _colliding_leaves(candidates, level.depth)
        )
        unvisited = (
            leaves if visited is None else attach(leaves, "left_anti", members=visited)
        )
        links_by_level.append(_verify_pairs_at_level(candidates, unvisited, level))
        min_similarities.extend(
            filter(None, links_by_level[-1].agg(F.min("weakest")).first())
        )
        required_depth = forest.depth_for(
            min(min_similarities, default=level.threshold), recall
        )
        if required_depth >= level.depth:
            return reduce(DataFrame.union, links_by_level)
        visited = leaves.select("members").distinct()
        level = replace(level, depth=required_depth, longer=level.depth)


def _colliding_leaves(texts: DataFrame, depth: int) -> DataFrame:
    """Return the texts that share a `node` at this depth, with the node's `tree` and `size`.

    Near-duplicates produce nodes with identical membership in most trees. `members` is a hash of a
    node's text ids, and only the first node with each hash is kept.
    """
    labels = texts.select("text_id", F.posexplode("labels").alias("tree", "label"))
    prefix = F.col("label").bitwiseAND(prefix_mask(depth))
    leaves = labels.withColumn("node", F.xxhash64("tree", prefix))
    nodes = leaves.groupBy("node").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("text_id")).alias("members"),
        F.first("tree").alias("tree"),
    )
    by_members = nodes.filter("size > 1").groupBy("members", "size")
    distinct_nodes = by_members.agg(
        F.min_by("node", "tree").alias("node"), F.min("tree").alias("tree")
    )
    collisions = attach(
        leaves.select("text_id", "node"), node=store(distinct_nodes, "trie-nodes")
    )
    return store(collisions, "trie-leaves")


def _candidate_texts(texts: DataFrame, rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Select the texts that share a node with another text, and join the `text` column back."""
    candidates = store(
        texts.join(leaves.select("text_id").distinct(), "text_id"), "contender-ids"
    )
    join_keys = ["doc_id", "digest"]
    return store(
        rows.join(candidates, join_keys).dropDuplicates(join_keys), "contenders"
    )


def _verify_pairs_at_level(
    candidates: DataFrame, leaves: DataFrame, level: "_Level"
) -> DataFrame:
    """Verify the pairs that first collide at this depth, using labels to route texts to tiles."""
    num_chunks = F.ceil(F.col("size") / level.limits.chunk_texts)
    nodes = F.collect_list(F.struct("tree", "node", "size")).alias("nodes")
    labelled = leaves.groupBy("text_id").agg(nodes).join(candidates, "text_id")
    members = labelled.select("text_id", "bytes", "labels", F.inline("nodes"))
    chunked = members.withColumns(
        {
            "label": F.col("labels")[F.col("tree")],
            "chunk": F.pmod(F.xxhash64("text_id"), num_chunks),
        }
    )
    chunk_pairs = chunked.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), num_chunks - 1))
    )
    cells = chunk_pairs.withColumns(
        {
            "low_chunk": F.least("chunk", "other"),
            "high_chunk": F.greatest("chunk", "other"),
        }
    )
    assignments = map_groups(
        cells,
        _CELL_KEYS,
        level.seat,
        _TILE_ASSIGNMENTS_SCHEMA,
        ["chunk", "label", "text_id"],
    )
    tiles = store(assignments, "seats").join(
        candidates.drop("digest", "bytes"), "text_id"
    )
    return store(
        map_groups(tiles, _TILE_KEYS, level.verify, _LINKS_SCHEMA, ["slice"]), "links"
    )


def _assign_clusters(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `class_id` and `n_links` for each distinct text."""
    roots = connected_components(links.select("node", "lower")).withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    joined = texts.join(link_counts, "text_id", "left").join(roots, "doc_id", "left")
    return joined.select(
        "digest",
        F.coalesce("root", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def _candidate_ranges(
    batch: pa.RecordBatch, offsets: np.ndarray, side_col: str
) -> list[np.ndarray]:
    """Return the start and stop indices of the rows to compare each row with.

    These are the later rows of its group or, in a two-sided group, the rows on the other side.
    """
    sides, low, high = (
        batch[name].to_numpy()
        for name in (side_col, f"low_{side_col}", f"high_{side_col}")
    )
    groups = parent_indices(offsets)
    high_side_starts = (offsets[:-1] + list_sums(sides == low, offsets))[groups]
    starts = np.where(low == high, np.arange(len(batch)) + 1, high_side_starts)
    return [starts, np.where(sides == low, offsets[groups + 1], 0)]


@dataclass(frozen=True)
class _Level:
    """Candidate generation and verification at one trie depth.

    `longer` is the previously processed prefix length, if any.
    """

    forest: LSHForest
    limits: TaskLimits
    threshold: float
    depth: int = MAX_DEPTH
    longer: int | None = None

    def seat(self, cells: pa.RecordBatch, offsets: np.ndarray) -> list:
        """Split cells into slices and assign each text to the tiles where it has new candidates."""
        slice_bytes = self.limits.slice_bytes
        cell_indices = parent_indices(offsets)
        weights = np.maximum(cells["bytes"].to_numpy(), slice_bytes // _TEXTS_PER_SLICE)
        prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
        is_high_side = cells["chunk"].to_numpy() != cells["low_chunk"].to_numpy()
        slices = (
            prefix_sums - prefix_sums[offsets[cell_indices]]
        ) // slice_bytes + is_high_side

        labels = list_array_to_matrix(cells["labels"], self.forest.trees)
        ranges = _candidate_ranges(cells, offsets, "chunk")
        radix = slices.max() + 1
        trees = cells["tree"].to_numpy()
        collisions = iter_first_collisions(
            labels, trees, self.depth, self.longer, *ranges
        )
        row_slice_keys = [
            np.unique(np.r_[left * radix + slices[right], right * radix + slices[left]])
            for left, right in collisions
        ]
        rows, other_slices = np.divmod(np.unique(np.concatenate(row_slice_keys)), radix)
        row_slices = slices[rows]
        slice_columns = [
            np.minimum(row_slices, other_slices),
            np.maximum(row_slices, other_slices),
            row_slices,
        ]
        return [
            *(cells[key].take(rows) for key in _CELL_KEYS),
            *slice_columns,
            cells["text_id"].take(rows),
        ]

    def verify(self, tiles: pa.RecordBatch, offsets: np.ndarray) -> list:
        """Check each tile's new candidate pairs by exact Jaccard and aggregate links per text."""
        ids, copies, trees = (
            tiles[name].to_numpy() for name in ("doc_id", "copies", "tree")
        )
        labels = list_array_to_matrix(tiles["labels"], self.forest.trees)
        ranges = _candidate_ranges(tiles, offsets, "slice")
        roots = ids.copy()
        link_counts = np.zeros(len(tiles), np.int64)
        min_similarities = np.ones(len(tiles))
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            tile = slice(start, stop)
            is_linked = np.zeros((stop - start, stop - start), bool)
            tile_ranges = (bounds[tile] - start for bounds in ranges)
            collisions = iter_first_collisions(
                labels[tile], trees[tile], self.depth, self.longer, *tile_ranges
            )
            for left, right in collisions:
                is_linked[left, right] = True
            similarity = _jaccard(*self.forest.shingles(tiles["text"][tile]))
            is_linked = (is_linked | is_linked.T) & (similarity >= self.threshold)
            roots[tile] = _tile_component_roots(ids[tile], is_linked)
            link_counts[tile] = is_linked @ copies[tile]
            min_similarities[tile] = similarity.min(initial=1, where=is_linked)
        rows = np.flatnonzero(link_counts)
        return [
            tiles["text_id"].take(rows),
            ids[rows],
            roots[rows],
            link_counts[rows],
            min_similarities[rows],
        ]


def _jaccard(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a tile's pairwise Jaccard similarities using matrix products over shared shingles."""
    num_texts = len(offsets) - 1
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.sort(codes * num_texts + parent_indices(offsets))
    codes, text_indices = np.divmod(entries[run_offsets(entries)[:-1]], num_texts)
    set_sizes = np.bincount(text_indices, minlength=num_texts)
    is_shared = np.bincount(codes)[codes] > 1
    text_indices = text_indices[is_shared]
    columns = parent_indices(run_offsets(codes[is_shared]))
    intersections = np.zeros((num_texts, num_texts))
    width = max(1, _MATRIX_ENTRIES // num_texts)
    bounds = run_offsets(columns // width)
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        incidence = np.zeros((num_texts, columns[stop - 1] % width + 1), np.float32)
        incidence[text_indices[start:stop], columns[start:stop] % width] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _tile_component_roots(ids: np.ndarray, is_linked: np.ndarray) -> np.ndarray:
    """Return the smallest id in each text's connected component within the tile."""
    roots = ids.copy()
    unvisited = is_linked.any(axis=1)
    while unvisited.any():
        members = frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(is_linked[frontier].any(axis=0) & unvisited)
            members = np.append(members, frontier)
        roots[members] = ids[members].min()
    return roots
