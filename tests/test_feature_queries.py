"""Test feature queries whose output depends on model training or random sampling."""

import math

import numpy as np

from matinee.plans import features, features_sql, ingest
from matinee.plans.inputs_sql import CATALOGUE


def test_movie_features_include_flags_year_and_title_vector(spark, tables):
    tables.run(
        spark,
        features.build_movie_features,
        "movie_id bigint, flags_set array<string>, release_year int, "
        "tv1 double, tv2 double, tv3 double",
    )
    tables.assert_same(
        "SELECT movie_id, flags_set, release_year FROM result",
        features_sql.MOVIE_FLAGS_AND_YEARS,
    )
    tables.assert_none(
        "SELECT * FROM result WHERE isfinite(tv1 + tv2 + tv3) IS NOT TRUE"
    )
    assert tables.value("SELECT count(DISTINCT tv1) FROM result") > 10


def test_word_vectors_cover_title_vocabulary(spark, tables):
    expected_schema = "word string, occurrences bigint, v1 double, v2 double, v3 double"
    tables.run(spark, features.title_word_vectors, expected_schema)
    tables.assert_same(
        "SELECT word, occurrences FROM result", features_sql.TITLE_WORD_COUNTS
    )

    word_vectors = tables.rows("SELECT word, [v1, v2, v3] FROM result")
    unit_vectors = {
        word: np.array(vector) / np.linalg.norm(vector) for word, vector in word_vectors
    }
    titles = tables.rows(
        f"SELECT coalesce(tokens, []) FROM ({features_sql.TITLE_YEAR_TOKENS})"
    )
    adjacent_similarities = [
        unit_vectors[a] @ unit_vectors[b]
        for (t,) in titles
        for a, b in zip(t, t[1:])
        if a != b
    ]
    centroid = np.mean(list(unit_vectors.values()), axis=0)
    assert np.mean(adjacent_similarities) > centroid @ centroid


def test_title_vector_is_mean_of_word_vectors(spark, tables):
    result = tables.run(
        spark,
        features.title_vectors,
        "movie_id bigint, tokens array<string>, word_vectors array<array<double>>, "
        "tv1 double, tv2 double, tv3 double",
    )
    tables.assert_same(
        "SELECT movie_id, tokens FROM result",
        f"SELECT movie_id, coalesce(tokens, []) FROM ({features_sql.TITLE_YEAR_TOKENS})",
    )
    vectors_by_token = {}
    for row in result.to_pylist():
        for token, vector in zip(row["tokens"], row["word_vectors"], strict=True):
            assert vectors_by_token.setdefault(token, vector) == vector
        mean = np.mean(row["word_vectors"] or [[0, 0, 0]], axis=0)
        assert np.allclose(
            [row["tv1"], row["tv2"], row["tv3"]], mean, rtol=0, atol=1e-12
        )


def test_title_words_predict_genres_of_held_out_movies(spark, tables):
    expected_schema = "movie_id bigint, split_name string, predicted_genre string"
    tables.run(spark, features.predict_missing_genres, expected_schema)
    eval_ctes = f"""
        WITH {CATALOGUE},
        judged AS (
            SELECT *, list_filter(genre_names, lambda g: g <> '(no genres listed)') AS labels
            FROM result JOIN catalogue USING (movie_id)),
        trained AS (SELECT unnest(labels) AS genre FROM judged WHERE split_name = 'train')"""
    tables.assert_same("SELECT movie_id FROM result", "SELECT movie_id FROM movies")
    tables.assert_none(
        f"{eval_ctes} FROM judged WHERE (split_name = 'unlabelled') <> (labels = [])"
    )
    tables.assert_none(
        f"{eval_ctes} FROM judged ANTI JOIN trained ON genre = predicted_genre"
    )
    tables.assert_none(
        f"{eval_ctes} SELECT coalesce(title, '') FROM judged GROUP BY 1 "
        "HAVING count(DISTINCT predicted_genre) > 1"
    )
    ((accuracy, baseline_accuracy),) = tables.rows(f"""{eval_ctes}
        SELECT avg(list_contains(labels, predicted_genre)::INT),
               avg(list_contains(labels, (SELECT mode(genre) FROM trained))::INT)
        FROM judged WHERE split_name = 'test'""")
    assert accuracy >= baseline_accuracy + 0.1


def test_each_rating_line_is_assigned_to_exactly_one_split(spark, tables):
    result = tables.run(
        spark,
        ingest.prepare_rating_splits,
        "user_id bigint, movie_id bigint, rating double, rated_at bigint, split_name string",
    )
    bigint_exprs = [
        f"TRY_CAST(regexp_extract(f[{n}], '^[+-]?[0-9]+$') AS BIGINT)"
        for n in (1, 2, 4)
    ]
    tables.assert_same(
        "SELECT user_id, movie_id, rated_at, rating FROM result",
        f"""SELECT {", ".join(bigint_exprs)}, TRY_CAST(regexp_extract(f[3], '^[-0-9.]+$') AS DOUBLE)
        FROM (SELECT string_split(raw_line, ',') AS f FROM rating_lines
              WHERE trim(raw_line) <> '')""",
    )
    train_fraction = tables.value("SELECT avg((split_name = 'train')::INT) FROM result")
    assert abs(train_fraction - 0.7) < 2 / math.sqrt(len(result))
