"""Streaming jobs that monitor and update the models between full training runs."""

from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import schemas
from matinee.defaults import FACTOR_REG_PARAM, RIDGE_REG_PARAM
from matinee.functions.ratings import has_rating, is_valid_rating, residual
from matinee.models.factors import fold_in
from matinee.models.linear import LinearRanker
from matinee.models.moments import Moments
from matinee.operators.features import FeatureSpace
from matinee.operators.history import get_active_users, union_ratings, get_user_history
from matinee.operators.lookups import attach, limit_broadcast_size
from matinee.sources.tables import create_small_dataframe
from matinee.streaming.history import BucketedHistory, UserLog
from matinee.streaming.job import AggregateJob, StreamJob
from matinee.streaming.tables import HISTORY_BATCH_ID, BatchLog, UpsertTable


class RankerErrorMonitor(AggregateJob):
    """Track a ranker's RMSE, MAE and counts of scored and skipped ratings per landed batch."""

    schema = "batch_at bigint, scored bigint, skipped bigint, squared double, absolute double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ranker: LinearRanker,
        profiles: DataFrame,
        catalogue: DataFrame,
    ):
        super().__init__(spark, folder)
        self.ranker = ranker
        self.profiles = profiles
        self.catalogue = catalogue

    def summarise(self, batch: DataFrame) -> DataFrame:
        error = F.when(has_rating(), residual())
        scored = self.ranker.score(
            batch, self.profiles, self.catalogue, on_missing="keep"
        )
        return scored.groupBy("batch_at").agg(
            F.count(error).alias("scored"),
            F.count_if(error.isNull()).alias("skipped"),
            F.sum(error * error).alias("squared"),
            F.sum(F.abs(error)).alias("absolute"),
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in summaries.columns if name != "batch_at"
        )
        return summaries.groupBy("batch_at").agg(*sums)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "batch_at",
            "scored",
            "skipped",
            F.sqrt(F.try_divide("squared", "scored")).alias("rmse"),
            F.try_divide("absolute", "scored").alias("mae"),
        )


class IncrementalRidgeTrainer(StreamJob):
    """Train ridge regression incrementally and save the weights after each batch.

    The weights match a full retrain. The only training state is the cumulative `Moments`, so each
    update takes a single pass over the new batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feature_space: FeatureSpace,
        reg_param: float = RIDGE_REG_PARAM,
    ):
        super().__init__(spark, folder)
        self.space = feature_space
        self.penalty = reg_param
        moments_schema = "names array<string>, sums array<double>"
        self.totals = BatchLog(spark, f"{folder}/moments", moments_schema)
        self.weights = BatchLog(spark, f"{folder}/weights", schemas.WEIGHTS)

    def start_from(self, history: DataFrame) -> Self:
        """Initialise the model from historical ratings, unless a previous run already has."""
        if HISTORY_BATCH_ID not in self.weights:
            self._add(history, HISTORY_BATCH_ID)
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with limit_broadcast_size(self.spark, batch.sparkSession):
            self._add(batch, batch_id)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        feature_names = self.space.names
        moments = Moments.of(self.space.examples(batch), feature_names)
        if previous := self.totals.last(through=batch_id - 1).first():
            if previous.names != feature_names:
                raise ValueError(
                    "the features have changed since the stored moments were gathered"
                )
            moments += Moments(
                feature_names, np.reshape(previous.sums, moments.sums.shape)
            )
        totals_row = (feature_names, moments.sums.ravel().tolist())
        self.totals.append(
            batch_id,
            create_small_dataframe(self.spark, [totals_row], self.totals.schema),
        )
        self.weights.append(batch_id, moments.ridge(self.penalty).to_table(self.spark))

    def result(self) -> DataFrame:
        return self.weights.last()


class UserFoldIn(StreamJob):
    """Refit the factors of each batch's users, including new users, with movie factors fixed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        movie_factors: DataFrame,
        reg_param: float = FACTOR_REG_PARAM,
    ):
        super().__init__(spark, folder)
        self.movie_factors = movie_factors
        self.penalty = reg_param
        self.history = BucketedHistory(
            history.filter(is_valid_rating()), f"{folder}/history"
        )
        self.log = UserLog(spark, f"{folder}/log", schemas.RATINGS)
        schema = "user_id bigint, rating_count bigint, factors array<double>"
        self.factors = UpsertTable(spark, f"{folder}/factors", schema, self._newest)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        known_movies = self.movie_factors.select("movie_id")
        valid_ratings = attach(
            batch.filter(is_valid_rating()), "left_semi", movie_id=known_movies
        )
        users = get_active_users(self.log.append(batch_id, valid_ratings))
        candidate_ratings = union_ratings(
            self.history.around(users), self.log.around(users, batch_id)
        )
        ratings = get_user_history(candidate_ratings.drop("rated_at"), users)
        self.factors.upsert(
            batch_id, fold_in(ratings, self.movie_factors, self.penalty)
        )

    def result(self) -> DataFrame:
        return self.factors.read()

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        """Return each user's latest factors by `rating_count`, which grows with every update."""
        return versions.groupBy("user_id").agg(
            F.max("rating_count").alias("rating_count"),
            F.max_by("factors", "rating_count").alias("factors"),
        )
