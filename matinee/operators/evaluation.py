"""Offline evaluation of ranked candidate lists against the movies that users later rated."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from matinee.schemas import USER_MOVIE_KEYS
from matinee.sources.scratch import materialize
from matinee.sources.tables import create_small_dataframe

_EVALUATION_KEYS = ["source_name", "cutoff"]


def evaluate_ranked_lists(
    targets: DataFrame, cutoffs: Sequence[int], **sources: DataFrame
) -> DataFrame:
    """Compute ranking metrics per source and cutoff against distinct target user-movie pairs.

    `recall` and `mrr` are averaged over all users with targets, including those without a list, and
    are null if there are no targets. The sources must contain lists only for users with targets.
    """
    target_counts = materialize(
        targets.groupBy("user_id").agg(F.count("*").alias("targets")), "targets"
    )
    tagged = (
        df.select(F.lit(name).alias("source_name"), *USER_MOVIE_KEYS, "list_rank")
        for name, df in sources.items()
    )
    # Materialize in input order, which keeps each user's rows together and makes counting users cheap.
    recommendations = materialize(reduce(DataFrame.union, tagged), "listed")

    def group_by_source_and_cutoff(df: DataFrame, *keys: str) -> GroupedData:
        df = df.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        return df.filter(F.col("list_rank") <= F.col("cutoff")).groupBy(
            *_EVALUATION_KEYS, *keys
        )

    user_metrics = group_by_source_and_cutoff(
        recommendations.join(targets, USER_MOVIE_KEYS), "user_id"
    ).agg(F.count("*").alias("hits"), F.max(1 / F.col("list_rank")).alias("reciprocal"))
    metric_sums = (
        user_metrics.join(target_counts, "user_id")
        .groupBy(*_EVALUATION_KEYS)
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(F.col("hits") / F.col("targets")).alias("recall"),
            F.sum("reciprocal").alias("mrr"),
        )
    )
    user_min_ranks = recommendations.groupBy("source_name", "user_id").agg(
        F.min("list_rank").alias("list_rank")
    )
    user_coverage = group_by_source_and_cutoff(
        user_min_ranks.join(target_counts, "user_id")
    ).agg(F.count("*").alias("users_served"))
    movie_min_ranks = recommendations.groupBy("source_name", "movie_id").agg(
        F.min("list_rank").alias("list_rank")
    )
    movie_coverage = group_by_source_and_cutoff(movie_min_ranks).agg(
        F.count("movie_id").alias("movies_listed")
    )
    report_keys = [(name, cutoff) for name in sources for cutoff in cutoffs]
    report = create_small_dataframe(
        targets.sparkSession, report_keys, "source_name string, cutoff int"
    )
    num_users = F.lit(target_counts.count())
    mean_metrics = (
        F.try_divide(name, num_users).alias(name) for name in ("recall", "mrr")
    )
    return (
        report.join(metric_sums, _EVALUATION_KEYS, "left")
        .join(user_coverage, _EVALUATION_KEYS, "left")
        .join(movie_coverage, _EVALUATION_KEYS, "left")
        .fillna(0)
        .select(
            *_EVALUATION_KEYS, "users_served", "movies_listed", "hits", *mean_metrics
        )
    )
