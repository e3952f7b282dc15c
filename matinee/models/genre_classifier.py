"""Predict a movie's genre from its title keywords."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.titles import title_keywords
from matinee.functions.vectors import array_literal
from matinee.operators.catalogue import MAX_GENRES
from matinee.operators.lookups import attach
from matinee.operators.partitioning import collect_bounded, sum_arrays
from matinee.sources.scratch import materialize

# Sentinel genre appended to every movie, so totals are computed in the same pass.
_ANY_WORD = ""

# Scores are fixed-point integers (millionths). Their sums are order-independent, so identical
# titles always get the same genre.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class GenreClassifier:
    """Scores each genre as its prior (share of all movies) plus the lift from each title word.

    `lifts` has one row per `word`, with one entry per genre. It is kept as a DataFrame because it
    grows with the vocabulary.
    """

    genres: Sequence[str]
    shares: Sequence[float]
    lifts: DataFrame

    @classmethod
    def fit(cls, movies: DataFrame, smoothing: float = 1.0) -> Self:
        """Train on movies with a `title` and a `genres` array.

        `smoothing` is a pseudo-count of movies added per word, distributed by the genre priors.
        """
        labels = movies.withColumn(
            "genre", F.explode(F.array_append("genres", _ANY_WORD))
        )
        genre_counts = dict(
            collect_bounded(labels.groupBy("genre").count(), MAX_GENRES + 1, "genres")
        )
        movie_count = genre_counts.pop(_ANY_WORD, 0)
        if not genre_counts:
            raise ValueError("no movie has a genre to learn from")
        genres = sorted(genre_counts)
        priors = [genre_counts[genre] / movie_count for genre in genres]

        counts = F.col("counts")
        lifts = F.zip_with(
            array_literal(genres, "string"),
            array_literal(priors, "double"),
            lambda genre, prior: (
                _FIXED_POINT_SCALE
                * (
                    F.coalesce(F.try_element_at(counts, genre), F.lit(0))
                    - prior * counts[_ANY_WORD]
                )
                / (counts[_ANY_WORD] + smoothing)
            ).cast("bigint"),
        )
        word_lifts = (
            labels.select(
                "genre", F.explode(title_keywords(F.col("title"))).alias("word")
            )
            .groupBy("word", "genre")
            .count()
            .groupBy("word")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("genre", "count"))).alias(
                    "counts"
                )
            )
            .select("word", lifts.alias("lifts"))
        )
        return cls(genres, priors, materialize(word_lifts, "genre-lifts"))

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add `predicted_genre` to movies, which must have unique ids.

        Titles with no known words fall back to the most common genre.
        """
        words = movies.select(
            "movie_id", F.explode(title_keywords(F.col("title"))).alias("word")
        )
        movie_lifts = sum_arrays(attach(words, word=self.lifts), "lifts", ["movie_id"])
        scores = F.zip_with(
            array_literal(
                [round(prior * _FIXED_POINT_SCALE) for prior in self.shares], "bigint"
            ),
            F.coalesce("lifts", F.array()),
            lambda prior, lift: prior + F.coalesce(lift, F.lit(0)),
        )
        best_index = F.array_position("scores", F.array_max("scores")).cast("int")
        genre = F.element_at(array_literal(self.genres, "string"), best_index)
        return (
            movies.join(movie_lifts, "movie_id", "left")
            .withColumn("scores", scores)
            .select(*movies.columns, genre.alias("predicted_genre"))
        )
