"""Helpers that load a directory's input tables and prepare them for the jobs."""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.concurrency import run_concurrently
from matinee.functions.ratings import is_valid_rating
from matinee.jobs.features import store_splits
from matinee.jobs.workspace import Workspace
from matinee.models.factors import FactorModel
from matinee.models.linear import LinearRanker
from matinee.operators.catalogue import parse_movie_metadata
from matinee.operators.feature_tables import MovieFeatureTable, UserFeatureTable
from matinee.operators.features import FeatureSpace
from matinee.operators.history import get_active_user_pairs
from matinee.operators.partitioning import ensure_min_partitions
from matinee.operators.profiles import filter_complete_profiles
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sources.database import ServingDatabase
from matinee.sources.raw_files import write_lines
from matinee.sources.scratch import materialize, new_scratch_path
from matinee.sources.tables import read_input, read_inputs


def catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the movies with their parsed genre array and release year."""
    return parse_movie_metadata(read_input(spark, sf_dir, "movies"))


def read_partitioned_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the rating history with enough partitions for heavy per-row work before a shuffle."""
    return ensure_min_partitions(read_input(spark, sf_dir, "ratings"))


def build_feature_space(spark: SparkSession, sf_dir: str) -> FeatureSpace:
    """Fit the linear ranker's feature space, excluding title embeddings."""
    return FeatureSpace.fit(*read_inputs(spark, sf_dir, "viewers", "movies"))


def load_serving_ranker(
    spark: SparkSession, sf_dir: str
) -> tuple[LinearRanker, DataFrame, DataFrame]:
    """Load the stored ranker, plus the complete profiles and catalogue needed for scoring."""
    weights, viewers = read_inputs(spark, sf_dir, "ranker_weights", "viewers")
    return (
        LinearRanker.from_table(weights),
        filter_complete_profiles(viewers),
        catalogue(spark, sf_dir),
    )


def load_factor_model(spark: SparkSession, sf_dir: str) -> FactorModel:
    """Load the stored factor model."""
    return FactorModel(*read_inputs(spark, sf_dir, "user_factors", "movie_factors"))


def load_seed_and_seen_pairs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct newly rated user-movie pairs, and all pairs rated by active users."""
    seen = get_active_user_pairs(*read_inputs(spark, sf_dir, "ratings", "new_ratings"))
    seen = materialize(seen, "seen")
    return seen.filter(F.col("in_new")).select(*USER_MOVIE_KEYS), seen.select(
        *USER_MOVIE_KEYS
    )


def create_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in the shared scratch directory."""
    return Workspace.under(new_scratch_path(spark, "workspace"))


def create_workspace_with_files(
    spark: SparkSession, sf_dir: str, mode: str
) -> Workspace:
    """Create a workspace with the raw files for `mode`: `movie`, `user`, `rating` or `all`."""
    workspace = create_workspace(spark)
    for source in ("movie", "user", "rating") if mode == "all" else (mode,):
        lines = ensure_min_partitions(read_input(spark, sf_dir, f"{source}_lines"))
        write_lines(lines, getattr(workspace, f"{source}_file"))
    return workspace


def create_workspace_with_features(
    spark: SparkSession, sf_dir: str, split: bool = False
) -> Workspace:
    """Create a workspace with user and movie features and, optionally, a train/test split."""
    workspace = create_workspace(spark)
    viewers, movies, ratings = read_inputs(
        spark, sf_dir, "viewers", "movies", "ratings"
    )
    tasks = [
        partial(MovieFeatureTable.create, movies, workspace.movie_features),
        partial(UserFeatureTable.create, viewers, workspace.user_features),
    ]
    if split:
        tasks.append(
            partial(store_splits, ratings.filter(is_valid_rating()), workspace)
        )
    run_concurrently(spark, *tasks)
    return workspace


def new_database_table(spark: SparkSession) -> ServingDatabase:
    """Return the session's serving database with a unique table name.

    Falls back to an embedded database (single machine only) if none is configured.
    """
    database = ServingDatabase.from_settings(spark) or ServingDatabase.embedded(spark)
    return replace(database, table=f"{database.table}_{uuid.uuid4().hex[:12]}")
