"""Tests for the shuffle cost of the similar-user search."""

from matinee.operators.neighbours import similar_users
from tests.costs import measure_shuffle_bytes


def test_candidate_generation_stays_within_shuffle_budget(spark):
    columns = "id div 10 AS user_id", "pmod(xxhash64(id), 4000) AS movie_id"
    ratings = spark.range(40_000).selectExpr(*columns)
    row_counts = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: row_counts.append(similar_users(ratings).count())
    )
    assert row_counts == [40_000]
    assert 0 < shuffle_bytes < 160 * 40_000
