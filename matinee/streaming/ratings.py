"""Streaming jobs for the rating log, batch statistics, latest ratings and genre profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matinee import schemas
from matinee.functions.ratings import is_valid_rating
from matinee.operators.catalogue import explode_genres, with_genres
from matinee.schemas import USER_MOVIE_KEYS
from matinee.streaming.job import AggregateJob, StreamJob
from matinee.streaming.tables import BatchLog


class RatingLog(StreamJob):
    """Append every landed row, unchanged and exactly once, to a persistent Parquet table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = BatchLog(spark, f"{folder}/log", schemas.LANDED_RATINGS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self.log.read()


class BatchReport(AggregateJob):
    """Report row, user, first-time user and cumulative row counts for each landed batch."""

    schema = "batch_at bigint, user_id bigint, row_count bigint"

    def summarise(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("batch_at", "user_id").agg(F.count("*").alias("row_count"))

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("batch_at", "user_id").agg(
            F.sum("row_count").alias("row_count")
        )

    def result(self) -> DataFrame:
        # In both windows, a partition holds at most one row per landed batch.
        first_batch = F.min("batch_at").over(Window.partitionBy("user_id"))
        is_first = F.col("user_id").isNotNull() & (F.col("batch_at") == first_batch)
        return (
            self.table.read()
            .withColumn("is_first", is_first)
            .groupBy("batch_at")
            .agg(
                F.sum("row_count").alias("batch_rows"),
                F.count("user_id").alias("batch_users"),
                F.count_if("is_first").alias("first_time_users"),
            )
            .withColumn(
                "log_rows", F.sum("batch_rows").over(Window.orderBy("batch_at"))
            )
        )


class LatestRatings(AggregateJob):
    """Keep the latest rating by `rated_at` for each user-movie pair.

    Null timestamps sort as oldest, and ties resolve to the higher rating.
    """

    schema = f"{schemas.RATINGS}, times_rated bigint"

    def summarise(self, batch: DataFrame) -> DataFrame:
        return self.merge(
            batch.filter(is_valid_rating()).withColumn("times_rated", F.lit(1))
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        latest = F.max(F.struct("rated_at", "rating"))
        return summaries.groupBy(*USER_MOVIE_KEYS).agg(
            latest["rating"].alias("rating"),
            latest["rated_at"].alias("rated_at"),
            F.sum("times_rated").alias("times_rated"),
        )


class GenreProfiles(AggregateJob):
    """Track short-term preferences: rating count, mean and latest timestamp per user and genre."""

    schema = "user_id bigint, genre string, rating_count bigint, rating_sum double, last_rated_at bigint"

    def __init__(self, spark: SparkSession, folder: str, catalogue: DataFrame):
        super().__init__(spark, folder)
        self.catalogue = catalogue

    def summarise(self, batch: DataFrame) -> DataFrame:
        return (
            explode_genres(with_genres(batch.filter(is_valid_rating()), self.catalogue))
            .groupBy("user_id", "genre")
            .agg(
                F.count("*").alias("rating_count"),
                F.sum("rating").alias("rating_sum"),
                F.max("rated_at").alias("last_rated_at"),
            )
        )

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("user_id", "genre").agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
            F.max("last_rated_at").alias("last_rated_at"),
        )

    def result(self) -> DataFrame:
        mean = (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating")
        return self.table.read().select(
            "user_id", "genre", "rating_count", mean, "last_rated_at"
        )
