"""Item-based and user-based collaborative filtering.

Similarity is the cosine similarity of two sets: |A & B| / sqrt(|A| * |B|).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matinee.concurrency import run_concurrently
from matinee.defaults import SEED
from matinee.functions.ratings import score_sort_key
from matinee.operators.cooccurrence import count_frequent_pairs
from matinee.operators.history import get_rated_pairs, get_user_history
from matinee.operators.lookups import attach
from matinee.operators.ordering import top_k
from matinee.operators.partitioning import get_task_count
from matinee.sources.scratch import materialize

# Movies per materialized chunk of a user's set, and candidates scored per unit of search depth.
CHUNK_SIZE = 4096
_CHECKS_PER_DEPTH = 3

_TALLY_BATCH_ROWS = 256

# Users are grouped by which hot movies they rated, giving at most 2^16 groups.
_HOT_MOVIE_THRESHOLD = 0.02
_MAX_HOT_MOVIES = 16


def _cosine_similarity(overlap: str, size: str, other_size: str) -> Column:
    denominator = F.sqrt(F.col(size).cast("double") * F.col(other_size))
    return (F.col(overlap) / denominator).alias("similarity")


def _top_k_neighbours(pairs: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(pairs, k, [key], [score_sort_key("similarity").desc(), "neighbour_id"])


def find_movie_neighbours(
    ratings: DataFrame, k: int = 20, min_common_users: int = 2
) -> DataFrame:
    """Return each movie's exact top `k` neighbours that share at least `min_common_users` users."""
    entries = materialize(get_rated_pairs(ratings), "entries")
    sizes = materialize(
        entries.groupBy("movie_id").agg(F.count("*").alias("size")), "audiences"
    )
    directions = F.array(
        *(
            F.struct(
                F.col(source_col).alias("movie_id"),
                F.col(target_col).alias("neighbour_id"),
            )
            for source_col, target_col in (
                ("movie_a", "movie_b"),
                ("movie_b", "movie_a"),
            )
        )
    )
    pairs = count_frequent_pairs(entries, min_common_users, sizes=sizes).select(
        F.inline(directions),
        "common_users",
        _cosine_similarity("common_users", "size_a", "size_b"),
    )
    return _top_k_neighbours(pairs, "movie_id", k).select(
        "movie_id", "list_rank", "neighbour_id", "common_users", "similarity"
    )


def similar_users(
    ratings: DataFrame,
    k: int = 10,
    quality: float = 0.88,
    pilot_count: int = 100,
    seed: int = SEED,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each user's approximate `k` nearest neighbours, with exact similarity scores.

    A self-join on movie is infeasible when most users have rated the same hot movie. However, a
    shared movie contributes most to the similarity with users who have few other ratings. Each
    movie therefore supplies its `depth` raters with the smallest sets as candidates, and each
    user's highest-weighted candidates are scored on the full sets.

    The depth is adaptive. Results are compared with the ground truth for a random sample of pilot
    users, and the depth grows until they reach `quality` times the true total similarity. Only
    users in the size buckets whose pilots miss that target are searched again.
    """
    pairs = materialize(get_rated_pairs(ratings), "entries")
    sizes = materialize(
        pairs.groupBy("user_id").agg(F.count("*").alias("size")), "set-sizes"
    )
    chunk_id = F.pmod(F.xxhash64("movie_id"), F.ceil(F.col("size") / piece_size))
    entries = attach(pairs, user_id=sizes).withColumn("piece", chunk_id)
    chunks = _group_by_chunk(entries).agg(F.collect_list("movie_id").alias("movies"))
    chunks = materialize(chunks, "set-pieces")
    entries = chunks.select(
        "user_id", "size", "piece", F.explode("movies").alias("movie_id")
    )
    is_split = F.col("size") > piece_size
    any_split = not sizes.filter(is_split).isEmpty()

    pilots = sizes.orderBy(F.xxhash64(F.lit(seed), "user_id")).limit(pilot_count)
    pilots = materialize(pilots.select("user_id", _size_bucket()), "pilots")

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        return _top_k_neighbours(
            _compute_exact_similarity(materialize(candidates, "candidates"), chunks),
            "user_id",
            k,
        )

    def search(query_entries: DataFrame, depth: int) -> DataFrame:
        candidates = materialize(
            _candidates(query_entries, entries, depth), "candidates"
        )
        single_chunk, multi_chunk = (
            candidates.filter(condition).drop("size")
            for condition in (~is_split, is_split)
        )
        neighbours = _top_k_neighbours(
            _compute_exact_similarity(single_chunk, chunks, salts_users=False),
            "user_id",
            k,
        )
        return (
            neighbours.union(rank_candidates(multi_chunk.distinct()))
            if any_split
            else neighbours
        )

    depth = k + 2
    neighbours, ground_truth = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(search(entries, depth), "similar-users"),
        lambda: materialize(
            rank_candidates(find_ground_truth_candidates(pairs, sizes, pilots, k)),
            "rivals",
        ),
    )
    while low_quality_buckets := _find_low_quality_buckets(
        neighbours, ground_truth, pilots, k, quality
    ):
        depth, needs_refinement = 3 * depth, _size_bucket().isin(low_quality_buckets)
        refined = search(entries.filter(needs_refinement), depth)
        unchanged = neighbours.join(
            sizes.filter(needs_refinement), "user_id", "left_anti"
        )
        neighbours = materialize(unchanged.unionByName(refined), "similar-users")
    return neighbours.select("user_id", "list_rank", "neighbour_id", "similarity")


def _group_by_chunk(entries: DataFrame) -> GroupedData:
    """Group each user's entries into chunks of bounded size, distributed across tasks."""
    repartitioned = entries.repartition(get_task_count(entries), "user_id", "piece")
    return repartitioned.groupBy("user_id", "size", "piece")


def find_ground_truth_candidates(
    pairs: DataFrame, sizes: DataFrame, pilots: DataFrame, k: int
) -> DataFrame:
    """Return candidate pairs that include each pilot user's true top `k` neighbours.

    Among users who rated the same hot movies and share nothing else with a pilot, those with the
    smallest sets are the most similar. Keeping only the `k` + 1 smallest of each such group avoids
    joining every rater of a hot movie.
    """
    rater_counts = pairs.groupBy("movie_id").count()
    popular_movies = rater_counts.filter(
        F.col("count") > _HOT_MOVIE_THRESHOLD * sizes.count()
    )
    hot_movies = (
        popular_movies.orderBy(F.desc("count"), "movie_id")
        .limit(_MAX_HOT_MOVIES)
        .collect()
    )
    is_hot_movie = F.col("movie_id").isin([row.movie_id for row in hot_movies])
    signature = F.sort_array(F.collect_list("movie_id")).alias("kind")
    user_signatures = (
        pairs.filter(is_hot_movie)
        .groupBy("user_id")
        .agg(signature)
        .join(sizes, "user_id")
    )
    representatives = top_k(
        user_signatures, k + 1, ["kind"], ["size", "user_id"]
    ).select("user_id", F.explode("kind"))
    neighbour_entries = (
        pairs.filter(~is_hot_movie)
        .union(representatives)
        .toDF("neighbour_id", "movie_id")
    )
    pilot_entries = materialize(get_user_history(pairs, pilots), "pilot-entries")
    joined = attach(neighbour_entries, like=pairs, movie_id=pilot_entries)
    return (
        joined.filter(F.col("user_id") != F.col("neighbour_id"))
        .drop("movie_id")
        .distinct()
    )


def _size_bucket() -> Column:
    """Bucket users by log2 of their set size, as similar sizes need about the same search depth."""
    return F.floor(F.log2("size")).alias("size_class")


def _find_low_quality_buckets(
    neighbours: DataFrame,
    ground_truth: DataFrame,
    pilots: DataFrame,
    k: int,
    quality: float,
) -> list[int]:
    """Return the size buckets whose pilots miss the quality target, or [] if it is met overall."""
    pilot_neighbours = neighbours.join(pilots, "user_id", "left_semi")
    true_neighbours = _top_k_neighbours(
        pilot_neighbours.unionByName(ground_truth).drop("list_rank").distinct(),
        "user_id",
        k,
    )
    negated_targets = true_neighbours.withColumn(
        "similarity", F.col("similarity") * (1e-9 - quality)
    )
    by_bucket = (
        pilot_neighbours.unionByName(negated_targets)
        .join(pilots, "user_id")
        .groupBy("size_class")
    )
    margins = dict(by_bucket.sum("similarity").collect())
    if sum(margins.values()) >= 0:
        return []
    return [bucket for bucket, margin in margins.items() if margin < 0]


def _select_top_candidates(batch: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """Return each row's top `count` users in `nominees` by total weight, excluding self-matches."""
    row_indices = np.asarray(pc.list_parent_indices(batch["nominees"]))
    candidate_ids, sizes = (
        np.asarray(pc.list_flatten(batch[name])) for name in ("nominees", "sizes")
    )
    weights = 1 / np.sqrt(sizes)
    user_ids = np.asarray(batch["user_id"])
    is_other_user = candidate_ids != user_ids[row_indices]
    ids, codes = np.unique(candidate_ids[is_other_user], return_inverse=True)
    keys, key_indices = np.unique(
        row_indices[is_other_user] * len(ids) + codes, return_inverse=True
    )
    row_indices, codes = np.divmod(keys, max(len(ids), 1))
    codes = codes[
        np.lexsort((-np.bincount(key_indices, weights[is_other_user]), row_indices))
    ]
    is_top = (
        np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) < count
    )
    query_users = batch.select(["user_id", "size"]).take(row_indices[is_top])
    return query_users.append_column("neighbour_id", pa.array(ids[codes[is_top]]))


def _candidates(query_entries: DataFrame, entries: DataFrame, depth: int) -> DataFrame:
    """Generate the highest-weighted candidate neighbours for each chunk of a query user's set."""
    raters = F.collect_list(
        F.struct("user_id", F.col("size").cast("int").alias("size"))
    )
    least_active_raters = top_k(entries, depth, ["movie_id"], ["size", "user_id"])
    # Two primitive arrays take far less space than an array of structs.
    rater_arrays = F.struct(
        raters["user_id"].alias("nominees"), raters["size"].alias("sizes")
    )
    inverted_index = materialize(
        least_active_raters.groupBy("movie_id").agg(rater_arrays.alias("votes")),
        "nominees",
    )
    chunk_candidates = _group_by_chunk(
        attach(query_entries, movie_id=inverted_index)
    ).agg(
        *(
            F.flatten(F.collect_list("votes")[name]).alias(name)
            for name in ("nominees", "sizes")
        )
    )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _TALLY_BATCH_ROWS):
                yield _select_top_candidates(
                    batch.slice(offset, _TALLY_BATCH_ROWS), _CHECKS_PER_DEPTH * depth
                )

    return chunk_candidates.mapInArrow(
        select_candidates, "user_id bigint, size bigint, neighbour_id bigint"
    )


def _compute_exact_similarity(
    candidates: DataFrame, chunks: DataFrame, salts_users: bool = True
) -> DataFrame:
    """Compute similarity over the full sets for deduplicated, materialized candidate pairs.

    Users with few candidates need no salting, which saves a shuffle when aggregating and ranking.
    """
    user_chunks = chunks.select("user_id", "size", "movies")
    neighbour_chunks = user_chunks.toDF(
        "neighbour_id", "neighbour_size", "neighbour_movies"
    )
    joined = attach(candidates, neighbour_id=neighbour_chunks)
    joined = (
        attach(joined, like=candidates, user_id=user_chunks)
        if salts_users
        else joined.join(user_chunks, "user_id")
    )
    return (
        joined.groupBy("user_id", "neighbour_id", "size", "neighbour_size")
        .agg(
            F.sum(F.size(F.array_intersect("movies", "neighbour_movies"))).alias(
                "common"
            )
        )
        .select(
            "user_id",
            "neighbour_id",
            _cosine_similarity("common", "size", "neighbour_size"),
        )
    )
