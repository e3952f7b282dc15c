"""Top-N popularity queries, also used as the fallback for cold-start users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.defaults import NUM_CANDIDATES
from matinee.operators.history import route_users
from matinee.operators.popularity import (
    best_rated_per_genre,
    most_rated,
    most_rated_per_segment,
    offer_most_rated,
)
from matinee.plans import inputs
from matinee.sources.tables import read_input, read_inputs


def top_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 movies by number of distinct raters."""
    ranked = most_rated(
        *read_inputs(spark, sf_dir, "ratings", "movies"), NUM_CANDIDATES
    )
    return ranked.select(
        "list_rank", "movie_id", "title", "raters", "rating_count", "mean_rating"
    )


def top_rated_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each genre's top ten movies by mean rating, among those with at least 20 raters."""
    ratings = read_input(spark, sf_dir, "ratings")
    return best_rated_per_genre(ratings, inputs.catalogue(spark, sf_dir))


def top_movies_per_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most-rated movies per gender and ten-year age bucket."""
    return most_rated_per_segment(
        *read_inputs(spark, sf_dir, "ratings", "viewers", "movies")
    )


def cold_start_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the ten most-rated movies to every viewer with no ratings."""
    viewers, ratings, new_ratings, movies = read_inputs(
        spark, sf_dir, "viewers", "ratings", "new_ratings", "movies"
    )
    cold_users = route_users(viewers, ratings, new_ratings).filter(
        F.col("route") == "cold_start"
    )
    return offer_most_rated(
        cold_users.join(viewers, "user_id", "left_semi"), ratings, movies
    )
