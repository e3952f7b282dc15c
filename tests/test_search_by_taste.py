"""Tests for exact batch search, which prunes the candidate items for each group of queries."""

import numpy as np
import pyarrow as pa
import pytest
from matinee.operators.catalogue import filter_referenced_movies

QUERIES, K = 33_000, 3


def brute_force_top_k(queries, items):
    chunks = np.array_split(queries, 30)
    return np.vstack(
        [np.argsort(-chunk @ items.T, kind="stable")[:, :K].copy() for chunk in chunks]
    )


def test_catalogue_is_filtered_to_referenced_movies(spark):
    df = spark.range(100).selectExpr("nullif(id % 4, 0) * 4 AS movie_id")
    catalogue = spark.range(10).selectExpr(
        "id AS movie_id", "id + 1990 AS release_year"
    )
    assert sorted(filter_referenced_movies(df, catalogue).collect()) == [
        (4, 1994),
        (8, 1998),
    ]
