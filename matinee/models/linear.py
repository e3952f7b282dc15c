"""The linear ranker: ridge regression of the rating on profile and movie features."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import schemas
from matinee.functions.ratings import has_rating, residual
from matinee.functions.vectors import look_up, total
from matinee.operators.features import (
    AGE,
    GENDER,
    GENRE,
    INTERCEPT,
    MAX_FEATURES,
    OCCUPATION,
    TITLE_PREFIX,
    YEAR,
    FeatureSpace,
    Ratings,
)
from matinee.operators.lookups import BucketedRows, attach
from matinee.operators.partitioning import collect_bounded
from matinee.sources.files import read_json, require_paths_absent, write_json
from matinee.sources.tables import read_table, create_small_dataframe, write_table


def prediction_from_terms() -> Column:
    """Return `prediction` as the sum of a ranker's `user_term` and `movie_term` columns."""
    return (F.col("user_term") + F.col("movie_term")).alias("prediction")


@dataclass(frozen=True)
class LinearRanker:
    """A linear model with weights keyed by feature name; missing weights default to zero.

    Binding weights by name rather than position prevents training-serving skew.
    """

    weights: Mapping[str, float]

    @classmethod
    def from_table(cls, weights: DataFrame) -> Self:
        """Build a ranker from a table of `feature` and `weight`."""
        rows = collect_bounded(
            weights.select("feature", "weight"), MAX_FEATURES + 1, "weights"
        )
        return cls(dict(rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a table of `feature` and `weight`."""
        return create_small_dataframe(spark, self.weights.items(), schemas.WEIGHTS)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights and feature order; fails if the path exists."""
        require_paths_absent(spark, path)
        write_table(self.to_table(spark), f"{path}/weights")
        write_json(spark, f"{path}/layout.json", list(self.weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a ranker written by `save`."""
        weights = cls.from_table(
            read_table(spark, f"{path}/weights", schemas.WEIGHTS)
        ).weights
        return cls(
            {name: weights[name] for name in read_json(spark, f"{path}/layout.json")}
        )

    def require_layout(self, space: FeatureSpace) -> None:
        """Raise if the layout of the feature tables has changed since training."""
        if list(self.weights) != [INTERCEPT, *space.names]:
            raise ValueError(
                "the ranker was trained on other features than the tables hold"
            )

    def user_term(self) -> Column:
        """Return the profile's score contribution plus the intercept; nulls contribute zero."""
        term = (
            F.coalesce("age", F.lit(0)) * self.weights.get(AGE, 0.0)
            + self._weight_of(GENDER, F.col("gender"))
            + self._weight_of(OCCUPATION, F.col("occupation").cast("string"))
            + self.weights.get(INTERCEPT, 0.0)
        )
        return term.alias("user_term")

    def movie_term(self) -> Column:
        """Return the score contribution of a movie's catalogue features."""
        term = total(F.transform("genres", lambda genre: self._weight_of(GENRE, genre)))
        term += F.col("release_year") * self.weights.get(YEAR, 0.0)
        for name, weight in self.weights.items():
            if name.startswith(TITLE_PREFIX):
                term += F.col(name) * weight
        return term.alias("movie_term")

    def score(
        self,
        pairs: DataFrame,
        profiles: DataFrame,
        catalogue: DataFrame,
        on_missing: Literal["drop", "keep", "error"] = "drop",
    ) -> DataFrame:
        """Add the unclipped `prediction`.

        Depending on `on_missing`, a pair with a missing profile or movie is dropped, is kept with a
        null prediction, or fails the job. Each user and movie is scored once, so only one number
        per side is joined to the pairs.
        """
        how = {"drop": "inner", "keep": "left", "error": "left"}[on_missing]
        scored = attach(
            pairs,
            how,
            user_id=profiles.select("user_id", self.user_term()),
            movie_id=catalogue.select("movie_id", self.movie_term()),
        ).select(*pairs.columns, prediction_from_terms())
        if on_missing != "error":
            return scored
        message = F.format_string(
            "no features for user %s and movie %s", "user_id", "movie_id"
        )
        return scored.filter(
            F.assert_true(F.col("prediction").isNotNull(), message).isNull()
        )

    def residuals(self, ratings: Ratings, space: FeatureSpace) -> DataFrame:
        """Return `user_id`, `movie_id`, `rating` and `residual` for each labelled example."""
        if isinstance(ratings, BucketedRows):
            joined = ratings.attach(
                space.catalogue.select("movie_id", self.movie_term())
            )
            terms = joined.withColumnRenamed("label", "rating").select(
                "*", self.user_term()
            )
            scored = terms.select("*", prediction_from_terms())
        else:
            scored = self.score(
                ratings.filter(has_rating()), space.profiles, space.catalogue
            )
        return scored.select(
            *schemas.USER_MOVIE_KEYS, "rating", residual().alias("residual")
        )

    def _weight_of(self, prefix: str, value: Column) -> Column:
        weights = {
            name.removeprefix(prefix): weight
            for name, weight in self.weights.items()
            if name.startswith(prefix)
        }
        return F.coalesce(look_up(value, weights, "double"), F.lit(0.0))
