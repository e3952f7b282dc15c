"""Test factor model training and search against a row-by-row NumPy reference."""

import numpy as np
import pytest

from matinee.plans import streams
from matinee.plans.inputs_sql import RATINGS
from tests.support import rmse, solve_factors_numpy

USABLE_RATINGS_SQL = (
    f"WITH {RATINGS} SELECT user_id, movie_id, rating FROM usable_ratings"
)
USABLE_HISTORY_SQL = f"{USABLE_RATINGS_SQL} WHERE source_name = 'ratings'"


def key_by_movie(ratings):
    return [(movie, user, rating) for user, movie, rating in ratings]


def compute_fit_metrics(ratings, user_factors, movie_factors):
    """Return the RMSE and the regularised ALS objective."""
    user_matrix = np.array([user_factors[user] for user, _, _ in ratings])
    movie_matrix = np.array([movie_factors[movie] for _, movie, _ in ratings])
    errors = np.array([rating for *_, rating in ratings]) - (
        user_matrix * movie_matrix
    ).sum(axis=1)
    return rmse(errors), errors @ errors + 0.01 * (
        np.square(user_matrix).sum() + np.square(movie_matrix).sum()
    )


def test_fold_in_solves_active_user_factors_from_full_rating_history(spark, tables):
    expected_schema = "user_id bigint, rating_count bigint, factors array<double>"
    tables.run(spark, streams.als_fold_in_stream, expected_schema)
    active_ratings_sql = f"""{USABLE_RATINGS_SQL} SEMI JOIN movie_factors USING (movie_id)
        QUALIFY bool_or(source_name = 'new_ratings') OVER (PARTITION BY user_id)"""
    tables.assert_same(
        "SELECT user_id, rating_count FROM result",
        f"SELECT user_id, count(*) FROM ({active_ratings_sql}) GROUP BY user_id",
    )
    expected = solve_factors_numpy(
        tables.rows(active_ratings_sql), dict(tables.rows("FROM movie_factors"))
    )
    for user, vector in tables.rows("SELECT user_id, factors FROM result"):
        assert np.allclose(vector, expected[user], rtol=0, atol=1e-8)
