"""Queries for genre-based candidate generation (recall) and its evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.defaults import NUM_CANDIDATES, NUM_RECOMMENDATIONS
from matinee.operators.catalogue import explode_genres
from matinee.operators.evaluation import evaluate_ranked_lists
from matinee.operators.history import (
    get_active_users,
    get_distinct_users,
    exclude_seen,
    get_rated_pairs,
    route_users,
    get_active_user_pairs,
    get_user_history,
)
from matinee.operators.neighbours import find_movie_neighbours
from matinee.operators.ordering import SortOrder
from matinee.operators.popularity import TopList, with_raters
from matinee.operators.reach import count_candidates, compute_expected_hits
from matinee.operators.recall import (
    best_in_seed_genres,
    genre_tastes,
    merge_candidates,
    recall_by_genre,
    recall_by_neighbours,
    recall_by_taste,
)
from matinee.plans import inputs
from matinee.sources.scratch import materialize
from matinee.sources.tables import read_input, read_inputs


def _load_catalogue_with_popularity(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, SortOrder]:
    catalogue = inputs.catalogue(spark, sf_dir).select("movie_id", "genres")
    catalogue = with_raters(catalogue, read_input(spark, sf_dir, "ratings"))
    return catalogue, [F.desc("raters"), "movie_id"]


def seen_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the movies each active user has already rated, which must not be recommended."""
    return get_active_user_pairs(*read_inputs(spark, sf_dir, "ratings", "new_ratings"))


def movies_by_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the movies in each genre."""
    return explode_genres(inputs.catalogue(spark, sf_dir)).select(
        "genre", "movie_id", "title"
    )


def genre_candidate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the total and unseen candidates that share a genre with each newly rated movie."""
    seeds, seen = inputs.load_seed_and_seen_pairs(spark, sf_dir)
    return count_candidates(seeds, inputs.catalogue(spark, sf_dir), seen)


def genre_recall_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each newly rated movie, sample 100 unseen movies that share a genre with it.

    The placeholder `rating` makes the candidates match the rating schema expected for scoring.
    """
    seeds, seen = inputs.load_seed_and_seen_pairs(spark, sf_dir)
    candidates = recall_by_genre(seeds, inputs.catalogue(spark, sf_dir), seen)
    return candidates.withColumn("rating", F.lit(0.0))


def rating_aware_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve each user's 100 most-rated unseen movies with a liked genre and no disliked genre.

    Genre preferences are derived from the user's new ratings.
    """
    _, seen = inputs.load_seed_and_seen_pairs(spark, sf_dir)
    preferences = genre_tastes(
        read_input(spark, sf_dir, "new_ratings"), inputs.catalogue(spark, sf_dir)
    )
    catalogue, sort_order = _load_catalogue_with_popularity(spark, sf_dir)
    candidates = recall_by_taste(preferences, catalogue, seen, sort_order)
    return candidates.select("user_id", "list_rank", "movie_id", "raters")


def merged_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each active user's popular same-genre movies with their top factor-model candidates."""
    seeds, seen = inputs.load_seed_and_seen_pairs(spark, sf_dir)
    catalogue, sort_order = _load_catalogue_with_popularity(spark, sf_dir)
    users = get_distinct_users(read_input(spark, sf_dir, "new_ratings"))
    return merge_candidates(
        by_genre=best_in_seed_genres(seeds, catalogue, seen, sort_order),
        by_factors=inputs.load_factor_model(spark, sf_dir)
        .for_users(users)
        .recommend(seen=seen),
    )


def genre_recall_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expected number of each user's newly rated movies in a genre-based sample.

    The seed movie is the latest one in the user's rating history.
    """
    ratings, new_ratings = read_inputs(spark, sf_dir, "ratings", "new_ratings")
    return compute_expected_hits(ratings, new_ratings, inputs.catalogue(spark, sf_dir))


def compare_recall_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate popularity, factor-model and movie-neighbour candidates against the new ratings.

    Movies in a user's rating history are excluded from both the candidates and the targets.
    """
    ratings, new_ratings = read_inputs(spark, sf_dir, "ratings", "new_ratings")
    history_pairs = materialize(get_rated_pairs(ratings), "entries")
    targets = materialize(
        exclude_seen(get_rated_pairs(new_ratings), history_pairs), "targets"
    )
    users = get_active_users(targets)
    seen = materialize(get_user_history(history_pairs, users), "seen")
    rater_counts = history_pairs.groupBy("movie_id").agg(F.count("*").alias("raters"))
    return evaluate_ranked_lists(
        targets,
        (NUM_RECOMMENDATIONS, NUM_CANDIDATES),
        top=TopList(rater_counts).offer(users, seen, NUM_CANDIDATES),
        factors=inputs.load_factor_model(spark, sf_dir)
        .for_users(users)
        .recommend(seen=seen),
        neighbours=recall_by_neighbours(
            seen, find_movie_neighbours(history_pairs), seen
        ),
    )


def refresh_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide per user whether to refresh recommendations, keep them, or fall back to popularity."""
    return route_users(*read_inputs(spark, sf_dir, "viewers", "ratings", "new_ratings"))
