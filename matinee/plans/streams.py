"""Queries that replay the new ratings through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import inputs
from matinee.sources.scratch import new_scratch_path
from matinee.sources.tables import read_input, read_inputs
from matinee.streaming.cooccurrence import PairCounts
from matinee.streaming.job import StreamJob
from matinee.streaming.learning import (
    RankerErrorMonitor,
    IncrementalRidgeTrainer,
    UserFoldIn,
)
from matinee.streaming.messages import MessageLanding
from matinee.streaming.popularity import ApproxRaterCounts, TrendingMovies
from matinee.streaming.ratings import (
    BatchReport,
    GenreProfiles,
    LatestRatings,
    RatingLog,
)
from matinee.streaming.refresh import CurrentLists
from matinee.streaming.replay import replay_ratings, replay_table


def _replay_new_ratings(job: StreamJob, sf_dir: str) -> DataFrame:
    return replay_ratings(read_input(job.spark, sf_dir, "new_ratings"), job)


def land_rating_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw rating messages into landing folders, quarantining those missing either id."""
    job = MessageLanding(
        spark, new_scratch_path(spark, "messages"), new_scratch_path(spark, "landing")
    )
    return replay_table(read_input(spark, sf_dir, "rating_lines"), job)


def rating_log_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append every landed batch to the persistent rating log exactly once."""
    return _replay_new_ratings(
        RatingLog(spark, new_scratch_path(spark, "rating-log")), sf_dir
    )


def landed_batch_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each landed batch's row, user and new-user counts, and the cumulative log size."""
    return _replay_new_ratings(
        BatchReport(spark, new_scratch_path(spark, "batch-report")), sf_dir
    )


def latest_rating_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert landed ratings into the history, keeping the latest rating per user and movie."""
    job = LatestRatings(spark, new_scratch_path(spark, "latest-ratings"))
    return _replay_new_ratings(
        job.start_from(inputs.read_partitioned_ratings(spark, sf_dir)), sf_dir
    )


def genre_profile_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the rating count and mean rating per active user and genre."""
    job = GenreProfiles(
        spark, new_scratch_path(spark, "profiles"), inputs.catalogue(spark, sf_dir)
    )
    return _replay_new_ratings(job, sf_dir)


def trending_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the hourly top ten movies by distinct rater count."""
    return _replay_new_ratings(
        TrendingMovies(spark, new_scratch_path(spark, "trending")), sf_dir
    )


def audience_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain an approximate distinct rater count per movie without rescanning the history."""
    job = ApproxRaterCounts(spark, new_scratch_path(spark, "audiences"))
    return _replay_new_ratings(
        job.start_from(read_input(spark, sf_dir, "ratings")), sf_dir
    )


def ranker_error_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the serving ranker's prediction error on each landed batch."""
    folder = new_scratch_path(spark, "ranker-errors")
    return _replay_new_ratings(
        RankerErrorMonitor(spark, folder, *inputs.load_serving_ranker(spark, sf_dir)),
        sf_dir,
    )


def ridge_update_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the ridge ranker incrementally; the final weights match a full retraining."""
    job = IncrementalRidgeTrainer(
        spark,
        new_scratch_path(spark, "ridge"),
        inputs.build_feature_space(spark, sf_dir),
    )
    return _replay_new_ratings(
        job.start_from(inputs.read_partitioned_ratings(spark, sf_dir)), sf_dir
    )


def als_fold_in_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the factor vector of each user with new ratings against the saved movie factors."""
    ratings, movie_factors = read_inputs(spark, sf_dir, "ratings", "movie_factors")
    job = UserFoldIn(spark, new_scratch_path(spark, "fold-in"), ratings, movie_factors)
    return _replay_new_ratings(job, sf_dir)


def cooccurrence_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the number of common users per movie pair as ratings arrive."""
    job = PairCounts(spark, new_scratch_path(spark, "pair-counts"))
    return _replay_new_ratings(
        job.start_from(read_input(spark, sf_dir, "ratings")), sf_dir
    )


def current_lists_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each user's latest top ten from the serving table, handling replays and late data."""
    job = CurrentLists(spark, new_scratch_path(spark, "current-lists"))
    return replay_table(read_input(spark, sf_dir, "served_recs"), job)
