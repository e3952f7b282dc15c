"""Tests that lookup joins match a plain join and salt hot keys when a shuffle is required."""

import pytest
from pyspark.sql import functions as F

from matinee.operators.lookups import attach
from tests.support import (
    NO_BROADCAST,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture
def ratings(spark):
    """Skewed ratings: half are for movie 0, mostly duplicates, and a quarter have a null movie_id."""
    row_id = F.col("id")
    return spark.range(0, 8000, numPartitions=40).select(
        F.when(row_id % 2 == 0, 1).otherwise(row_id % 700).alias("user_id"),
        F.when(row_id % 2 == 0, 0)
        .when(row_id % 4 == 1, row_id % 900)
        .alias("movie_id"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salting_does_not_change_the_result(spark, ratings, how):
    users = spark.range(600).selectExpr("id AS user_id", "id + 1 AS age")
    movies = spark.range(800).selectExpr(
        "id AS movie_id", "explode(array('A', 'B')) AS genre"
    )
    expected = ratings.join(users, "user_id", how).join(movies, "movie_id", how)
    with session_settings(spark, NO_BROADCAST):
        salted = attach(ratings, how, user_id=users, movie_id=movies)
        assert salted.columns == expected.columns
        assert collect_sorted_rows(salted) == collect_sorted_rows(expected)


def test_hot_key_is_spread_across_partitions(spark, ratings):
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = attach(ratings, "left", movie_id=spark.range(800).toDF("movie_id"))
        partition_counts = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 0.4 * 8000


def test_small_table_is_broadcast_without_salting(spark, ratings):
    plan = get_executed_plan(
        attach(ratings, movie_id=spark.range(800).toDF("movie_id"))
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_hot_key_detection_is_cached(spark, ratings):
    movies = spark.range(800).toDF("movie_id")
    sc = spark.sparkContext
    with session_settings(spark, NO_BROADCAST):
        attach(ratings, movie_id=movies)
        job_ids = set(sc.statusTracker().getJobIdsForGroup())
        attach(ratings.withColumn("more", F.lit(1)), "left", movie_id=movies)
        attach(ratings.distinct(), like=ratings, movie_id=movies)
    assert set(sc.statusTracker().getJobIdsForGroup()) <= job_ids
