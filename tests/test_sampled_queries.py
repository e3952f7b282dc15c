"""Tests that check sampled and approximate queries against full populations and exact results."""

import time

import pytest

from matinee.plans import (
    neighbours,
    neighbours_sql,
    recall,
    recall_sql,
    streams,
    streams_sql,
)
from matinee.plans.inputs_sql import RATINGS
from tests.support import NO_BROADCAST, session_settings

RANKED_LIST_SCHEMA = "list_rank int, movie_id bigint, prediction double"


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcasts", "no broadcasts"])
def either_plan(spark, request):
    with session_settings(spark, request.param):
        yield


def assert_full_lists_of_eligible_movies(tables, eligible_sql, group_keys, list_size):
    tables.db.execute(f"CREATE OR REPLACE TABLE eligible AS {eligible_sql}")
    tables.assert_none(
        f"SELECT * FROM result ANTI JOIN eligible USING ({group_keys}, movie_id)"
    )
    tables.assert_same(
        f"SELECT {group_keys}, count(*), count(DISTINCT movie_id) FROM result GROUP BY ALL",
        f"SELECT {group_keys}, least(count(DISTINCT movie_id), {list_size}) AS n, n "
        f"FROM eligible GROUP BY {group_keys}",
    )


def assert_top_k_of_uniform_sample(tables, eligible_sql, group_keys):
    """Assert that the lists are consistent with the top 10 of a uniform sample of 100 movies.

    On average, 5.5% of all eligible movies score higher than a movie in such a top 10.
    """
    eligible_sql = (
        f"SELECT DISTINCT {group_keys}, movie_id, prediction FROM ({eligible_sql})"
    )
    assert_full_lists_of_eligible_movies(tables, eligible_sql, group_keys, 10)
    tables.assert_ranked(group_keys, "prediction DESC, movie_id")
    ranked_join_sql = f"""(
        SELECT *, count(*) OVER (PARTITION BY {group_keys}) AS choices,
               rank() OVER (PARTITION BY {group_keys} ORDER BY prediction DESC) - 1 AS better,
               row_number() OVER (PARTITION BY {group_keys} ORDER BY prediction DESC, movie_id) AS place
        FROM eligible) e JOIN result r USING ({group_keys}, movie_id)"""
    ((mismatch_count, mean_relative_rank),) = tables.rows(
        f"""SELECT count(*) FILTER (e.prediction <> r.prediction
                                    OR choices <= 100 AND place <> list_rank),
                   coalesce(avg(better / choices) FILTER (choices > 100), 0)
        FROM {ranked_join_sql}"""
    )
    assert mismatch_count == 0
    assert mean_relative_rank < 0.08


def test_genre_recall_samples_eligible_movies_uniformly(spark, tables, either_plan):
    schema = "user_id bigint, seed_movie_id bigint, movie_id bigint, rating double"
    tables.run(spark, recall.genre_recall_sample, schema)
    group_keys = "user_id, seed_movie_id"
    assert_full_lists_of_eligible_movies(
        tables, recall_sql.ELIGIBLE_MOVIES, group_keys, 100
    )
    tables.assert_none("SELECT * FROM result WHERE rating <> 0")
    mean_percent_rank = tables.value(
        f"""SELECT coalesce(avg(position), 0.5) FROM result JOIN (
            SELECT *, percent_rank() OVER (PARTITION BY {group_keys} ORDER BY movie_id) AS position
            FROM eligible QUALIFY count(*) OVER (PARTITION BY {group_keys}) > 100
        ) USING ({group_keys}, movie_id)"""
    )
    assert mean_percent_rank == pytest.approx(0.5, abs=0.02)


def test_every_message_with_both_ids_is_ingested(spark, tables):
    schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint, batch_at bigint"
    tables.run(spark, streams.land_rating_stream, schema)
    user_id_expr, movie_id_expr = (
        f"TRY_CAST(regexp_extract(split_part(raw_line, ',', {n}), '^[+-]?[0-9]+$') AS BIGINT)"
        for n in (1, 2)
    )
    tables.assert_same(
        "SELECT user_id, movie_id FROM result WHERE batch_at IS NOT NULL",
        f"SELECT {user_id_expr} AS u, {movie_id_expr} AS m FROM rating_lines WHERE u IS NOT NULL AND m IS NOT NULL",
    )


def test_approx_rater_counts_are_within_tolerance(spark, tables):
    schema = "movie_id bigint, rating_count bigint, raters_estimate bigint"
    tables.run(spark, streams.audience_approx, schema)
    exact_sql = streams_sql.EXACT_RATER_COUNTS
    tables.assert_same(
        "SELECT movie_id, rating_count FROM result",
        f"SELECT movie_id, rating_count FROM ({exact_sql})",
    )
    tables.assert_none(f"""FROM result JOIN ({exact_sql}) USING (movie_id)
        WHERE raters_estimate < 1 OR abs(raters_estimate - raters) > 0.05 * raters""")


def test_similar_users_have_exact_similarities_and_approximate_top_k(spark, tables):
    schema = "user_id bigint, list_rank int, neighbour_id bigint, similarity double"
    tables.run(spark, neighbours.similar_users_approx, schema)
    tables.db.execute(
        f"CREATE OR REPLACE TABLE exact AS {neighbours_sql.USER_SIMILARITIES}"
    )
    tables.assert_ranked("user_id", "round(similarity, 9) DESC, neighbour_id")
    tables.assert_none("FROM result WHERE list_rank > 10")
    tables.assert_same(
        "SELECT user_id, neighbour_id, similarity FROM result",
        "FROM exact SEMI JOIN result USING (user_id, neighbour_id)",
    )
    top_k_sum_sql = "SELECT sum(s) FROM (SELECT list_sum(max(similarity, 10)) s FROM exact GROUP BY user_id)"
    assert tables.value("SELECT sum(similarity) FROM result") >= 0.85 * tables.value(
        top_k_sum_sql
    )
