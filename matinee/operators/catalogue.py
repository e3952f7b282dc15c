"""The movie catalogue used for recall and ranking: `movie_id`, a `genres` array, `release_year`."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.genres import split_genres
from matinee.functions.titles import release_year
from matinee.operators.lookups import attach
from matinee.operators.partitioning import collect_bounded
from matinee.sources.scratch import materialize

# Every genre becomes a feature and a column, so exceeding this limit indicates malformed input.
MAX_GENRES = 2048


class Genre(NamedTuple):
    """An entry in the genre vocabulary."""

    name: str
    movie_count: int


def parse_movie_metadata(movies: DataFrame) -> DataFrame:
    """Parse `genres` into a sorted array and add `release_year`, preserving other columns."""
    return movies.withColumns(
        {
            "genres": F.sort_array(split_genres(F.col("genres"))),
            "release_year": release_year(F.col("title")),
        }
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode the `genres` array into one row per `genre`."""
    return df.withColumn("genre", F.explode("genres"))


def with_genres(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join `genres` from the catalogue, using an empty array for unmatched movies."""
    joined = attach(df, "left", movie_id=catalogue.select("movie_id", "genres"))
    return joined.withColumn("genres", F.coalesce("genres", F.array()))


def filter_referenced_movies(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the catalogue rows referenced by `df`, materialized so that Spark knows their size.

    Candidate lists overlap heavily, so the result is often small enough for a broadcast join.
    """
    referenced_movies = catalogue.join(
        df.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    return materialize(referenced_movies, "named-movies")


def build_genre_vocabulary(movies: DataFrame) -> list[Genre]:
    """Return genres in order of first appearance: by movie id, then by position in `genres`."""
    movie_genres = movies.select(
        "movie_id",
        F.posexplode(split_genres(F.col("genres"))).alias("position", "genre"),
    )
    genre_stats = movie_genres.groupBy("genre").agg(
        F.min(F.struct("movie_id", "position")).alias("first"),
        F.count("*").alias("movie_count"),
    )
    rows = collect_bounded(
        genre_stats.select("first", "genre", "movie_count"), MAX_GENRES, "genres"
    )
    return [Genre(name, movie_count) for _, name, movie_count in sorted(rows)]
