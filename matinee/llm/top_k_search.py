"""Exact top-k search by integer inner product, using an M-tree with its pages stored in a table.

The root node's routing objects partition the vectors into regions. Each region is split into shards
of bounded size, with one subtree per shard. A query first searches its home shard, one shard of its
nearest region. The resulting search radius prunes the remaining regions, pages and entries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.batches import arrow_schema, arrow_table, record_batch
from matinee.llm.mtree import (
    NO_SCORE,
    Page,
    BestFirstSearch,
    bulk_load,
    distances,
    inner_products,
    to_metric_space,
    search_radii,
    squared_norms,
)
from matinee.llm.ragged import lengths_to_offsets, concat_ranges, list_array_to_matrix
from matinee.llm.stages import Stage, store
from matinee.operators.ordering import top_k
from matinee.operators.partitioning import group_by_tile

SHARD_VECTORS = 8192
QUERIES_PER_BLOCK = 8192

# Maximum number of vectors sampled as routing objects. The sample affects speed, not results.
MAX_ROUTING_OBJECTS = 1024

_ROWS_PER_BATCH = 256
_PAGES_SCHEMA = (
    "shard bigint, page int, is_leaf boolean, targets array<bigint>, vectors array<bigint>,"
    " radii array<double>, parent_distances array<double>"
)
_RESULT_SCHEMA = "query_id bigint, digest bigint, id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component `x` to floor(scale * x).

    The result is null if the vector is null, has a null or non-finite component, or has a norm
    large enough that its scores could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return F.when(squared_norm < 2.0**62, F.transform(scaled, lambda x: F.floor(x)))


@dataclass(frozen=True)
class _TopNode:
    """The root node: routing objects, their covering radii, and the first shard of each region."""

    vectors: np.ndarray
    radii: np.ndarray
    first_shards: np.ndarray
    longest: int

    def visits(
        self, queries: pa.RecordBatch, at_home: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query row indices and the shards to search for them.

        With `at_home`, select each query's home shard. Otherwise, select all other shards that
        its score lower bound (`floor`) does not prune.
        """
        vectors = list_array_to_matrix(queries["vector"], self.vectors.shape[1])
        sq_norms = squared_norms(vectors)
        shard_counts = np.diff(self.first_shards)
        scores = inner_products(vectors, self.vectors, self.longest)
        nearest = scores.argmax(axis=1)
        home_shards = (
            self.first_shards[nearest]
            + queries["digest"].to_numpy() % shard_counts[nearest]
        )
        if at_home:
            return np.arange(len(queries)), home_shards
        query_radii = search_radii(sq_norms, self.longest, queries["floor"].to_numpy())
        min_distances = distances(sq_norms[:, None], self.longest, scores) - self.radii
        rows, regions = np.nonzero(min_distances <= query_radii[:, None])
        shards = concat_ranges(self.first_shards[regions], shard_counts[regions])
        rows = np.repeat(rows, shard_counts[regions])
        is_unvisited = shards != home_shards[rows]
        return rows[is_unvisited], shards[is_unvisited]


@dataclass(frozen=True)
class MTreeIndex:
    """An M-tree index: the root node and a materialized table of every shard's pages."""

    top: _TopNode
    pages: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> Self:
        """Index every row with an `id` and an integer `vector`, preserving duplicates.

        Shorter vectors are padded with zeros.
        """
        with Stage(vectors.sparkSession, "m-tree") as stage:
            df = store(vectors.select("id", "vector"), "vectors").dropna()
            sq_norm = F.aggregate(
                "vector", F.lit(0).cast("bigint"), lambda acc, x: acc + x * x
            )
            aggregates = [F.count("*"), F.max(F.size("vector")), F.max(sq_norm)]
            count, dim, max_sq_norm = df.agg(*aggregates).first()
            dim, max_sq_norm = max(dim or 0, 1), max_sq_norm or 0
            df = _pad_vectors(df, dim)
            sample_size = min(MAX_ROUTING_OBJECTS, math.ceil(2 * count / shard_vectors))
            sample = df.orderBy(F.xxhash64("id"), "id").limit(sample_size).toArrow()
            routing = np.unique(list_array_to_matrix(sample["vector"], dim), axis=0)

            assigned = store(_assign_regions(df, routing, max_sq_norm), "regions")
            stats = (
                assigned.groupBy("region")
                .agg(F.count("*"), F.max("distance"))
                .toArrow()
            )
            regions, sizes, radii = (
                column.to_numpy() for column in stats.sort_by("region").columns
            )
            shard_counts = np.zeros(len(routing), np.int64)
            shard_counts[regions] = -(-sizes // shard_vectors)
            root = _TopNode(
                routing[regions],
                radii,
                lengths_to_offsets(shard_counts[regions]),
                max_sq_norm,
            )
            return cls(
                root,
                stage.keep(
                    _build_shard_trees(assigned, shard_counts, dim, max_sq_norm)
                ),
            )

    def search(
        self, queries: DataFrame, k: int, queries_per_block: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return `query_id`, `rank`, `id` and `score` of the top `k` matches for each query.

        Queries have an `id` and a `vector`; they are deduplicated, and skipped if either is null.
        Ties go to the smaller id, and rows with the query's own id are excluded.
        """
        padded = _pad_vectors(
            queries.select("id", "vector").dropna(), self.top.vectors.shape[1]
        )
        keyed = padded.distinct().select(
            F.col("id").alias("query_id"), F.xxhash64("*").alias("digest"), "vector"
        )
        stored = store(keyed, "queries")
        keys = ["query_id", "digest"]
        num_blocks = max(1, math.ceil(stored.count() / queries_per_block))

        unbounded = stored.withColumn("floor", F.lit(NO_SCORE))
        home_results = store(
            self._visit(unbounded, k, num_blocks, at_home=True), "home-results"
        )
        bounds = home_results.groupBy(*keys).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        min_score = F.coalesce("floor", F.lit(NO_SCORE))
        bounded = stored.join(bounds, keys, "left").withColumn("floor", min_score)
        candidates = home_results.union(
            self._visit(bounded, k, num_blocks, at_home=False)
        )
        ranked = top_k(candidates, k, keys, [F.desc("score"), "id"], "rank")
        return ranked.select("query_id", "rank", "id", "score")

    def _visit(
        self, queries: DataFrame, k: int, num_blocks: int, at_home: bool
    ) -> DataFrame:
        """Return the top `k` per query and shard. Each tile pairs a shard with a query block."""
        root = self.top
        num_tiles = max(1, int(self.top.first_shards[-1]) * num_blocks)
        schema = arrow_schema(_RESULT_SCHEMA)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches if len(root.vectors) else ():
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    chunk = batch.slice(start, _ROWS_PER_BATCH)
                    rows, shards = root.visits(chunk, at_home)
                    block = (chunk["digest"].to_numpy()[rows] >> 32) % num_blocks
                    yield chunk.take(rows).append_column(
                        "tile", pa.array(shards * num_blocks + block)
                    )

        def search_tile(tile_queries: pa.Table, pages: pa.Table) -> pa.Table:
            return _search_tile(tile_queries, pages, k, root, schema)

        routed = queries.mapInArrow(
            route_queries, queries.withColumn("tile", F.col("digest")).schema
        )
        first_tile = F.col("shard") * num_blocks
        replicated = self.pages.withColumn(
            "tile", F.explode(F.sequence(first_tile, first_tile + num_blocks - 1))
        )
        cogrouped = group_by_tile(routed, num_tiles).cogroup(
            group_by_tile(replicated, num_tiles)
        )
        return cogrouped.applyInArrow(search_tile, _RESULT_SCHEMA)


def _pad_vectors(df: DataFrame, dim: int) -> DataFrame:
    zeros = F.array_repeat(F.lit(0).cast("bigint"), dim)
    return df.withColumn("vector", F.slice(F.concat("vector", zeros), 1, dim))


def _assign_regions(df: DataFrame, routing: np.ndarray, max_sq_norm: int) -> DataFrame:
    """Add the `region` of each vector's nearest routing object, and the `distance` to it."""
    ddl = "id bigint, vector array<bigint>, region int, distance double"
    schema = arrow_schema(ddl)
    centres = to_metric_space(routing, max_sq_norm)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_metric_space(
                list_array_to_matrix(batch["vector"], routing.shape[1]), max_sq_norm
            )
            regions = (points @ centres.T).argmax(axis=1)
            centre_distances = np.sqrt(squared_norms(points - centres[regions]))
            yield record_batch(
                [batch["id"], batch["vector"], regions, centre_distances], schema
            )

    return df.mapInArrow(assign_batches, ddl)


def _build_shard_trees(
    df: DataFrame, shard_counts: np.ndarray, dim: int, max_sq_norm: int
) -> DataFrame:
    """Hash-partition each region into `shard_counts[region]` shards and build a tree per shard."""
    schema = arrow_schema(_PAGES_SCHEMA)

    def look_up_by_region(values: np.ndarray) -> Column:
        return F.lit(values.tolist()).cast("array<bigint>")[F.col("region")]

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = bulk_load(
            rows["id"].to_numpy(),
            list_array_to_matrix(rows["vector"], dim),
            max_sq_norm,
        )
        page_rows = [
            (
                page_id,
                page.is_leaf,
                page.targets,
                page.vectors.ravel(),
                page.radii,
                page.parent_distances,
            )
            for page_id, page in tree.items()
        ]
        return arrow_table(
            [[rows["shard"][0].as_py()] * len(tree), *zip(*page_rows)], schema
        )

    row_hash = F.xxhash64("id", "vector", F.spark_partition_id())
    shard = look_up_by_region(lengths_to_offsets(shard_counts)) + F.pmod(
        row_hash, look_up_by_region(shard_counts)
    )
    sharded = df.select(shard.alias("shard"), "id", "vector")
    return group_by_tile(sharded, int(shard_counts.sum()), "shard").applyInArrow(
        build_tree, _PAGES_SCHEMA
    )


def _search_tile(
    queries: pa.Table, pages: pa.Table, k: int, root: _TopNode, schema: pa.Schema
) -> pa.Table:
    if not len(queries):
        return schema.empty_table()
    dim, tree = root.vectors.shape[1], {}
    for row, page_id in enumerate(pages["page"].to_pylist()):
        targets, vectors, radii, parent_distances = (
            pages[name][row].values.to_numpy()
            for name in ("targets", "vectors", "radii", "parent_distances")
        )
        is_leaf = pages["is_leaf"][row].as_py()
        tree[page_id] = Page(
            is_leaf, targets, vectors.reshape(-1, dim), radii, parent_distances
        )
    ids, digests, min_scores = (
        queries[name].to_numpy() for name in ("query_id", "digest", "floor")
    )
    search = BestFirstSearch(
        ids, list_array_to_matrix(queries["vector"], dim), min_scores, k, root.longest
    ).run(tree)
    rows, _ = hit_indices = np.nonzero(search.scores != NO_SCORE)
    return arrow_table(
        [
            ids[rows],
            digests[rows],
            search.found[hit_indices],
            search.scores[hit_indices],
        ],
        schema,
    )
