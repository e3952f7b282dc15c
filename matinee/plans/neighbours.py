"""Collaborative-filtering queries."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import neighbours
from matinee.operators.recall import recall_by_neighbours
from matinee.plans import inputs
from matinee.sources.tables import read_input


def movie_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each movie's 20 nearest neighbours by cosine similarity of their rater sets."""
    return neighbours.find_movie_neighbours(read_input(spark, sf_dir, "ratings"))


def neighbour_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve 100 unseen movies per active user from neighbours of their newly rated movies."""
    seeds, seen = inputs.load_seed_and_seen_pairs(spark, sf_dir)
    return recall_by_neighbours(seeds, movie_neighbours(spark, sf_dir), seen)


def similar_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours based on the movies they rated."""
    return neighbours.similar_users(read_input(spark, sf_dir, "ratings"))
