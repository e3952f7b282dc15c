"""Refresh job: consume ratings from the landing area and publish updated recommendations."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.models import load_ranker
from matinee.jobs.workspace import Workspace
from matinee.models.rankers import load_saved_ranker
from matinee.operators.recommend import ColdStartRecommender, Recommender
from matinee.sources.database import ServingDatabase
from matinee.streaming.landing import read_rating_stream
from matinee.streaming.refresh import ListRefresh


def create_refresh_job(
    spark: SparkSession,
    workspace: Workspace,
    history: DataFrame,
    database: ServingDatabase | None = None,
    ranker_path: str | None = None,
    cold_start: bool = False,
) -> ListRefresh:
    """Create a refresh job using the workspace's ranker, or the one saved at `ranker_path`.

    Movies in a user's `history` are never recommended. With `cold_start`, users with no profile
    or no recall candidates also get recommendations.
    """
    if ranker_path is None:
        ranker, feature_space = load_ranker(spark, workspace)
    else:
        ranker = load_saved_ranker(spark, ranker_path)
        feature_space = workspace.read_features(spark)
    recommender = Recommender(ranker, feature_space.profiles, feature_space.catalogue)
    if cold_start:
        recommender = ColdStartRecommender(recommender, feature_space.profiles, history)
    return ListRefresh(spark, workspace.refresh, recommender, history, database)


def refresh_recommendations(
    job: ListRefresh,
    landing_dir: str,
    trigger_interval: str | None = None,
    archive_dir: str | None = None,
    refresh_all: bool = False,
) -> None:
    """Process the landing backlog, then keep streaming until stopped if `trigger_interval` is set.

    With `refresh_all`, recommendations for all logged users are recomputed after the backlog.
    """
    stream = read_rating_stream(job.spark, landing_dir, archive_dir)
    job.drain(stream)
    if refresh_all:
        job.redraw_all()
    if trigger_interval:
        job.start(stream, trigger_interval).awaitTermination()
