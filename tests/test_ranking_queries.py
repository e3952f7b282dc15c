"""Tests that compare trained rankers with NumPy reference fits on the same examples."""

import numpy as np
import pytest

from matinee.operators.features import FeatureSpace
from matinee.plans import features_sql, ranking, streams
from matinee.plans.inputs_sql import CATALOGUE, PROFILES
from matinee.sources.tables import read_inputs
from tests.support import to_matrix, fit_ridge_numpy, rmse

HISTORICAL_EXAMPLES_SQL = features_sql.TRAINING_EXAMPLES
NEW_EXAMPLES_SQL = HISTORICAL_EXAMPLES_SQL.replace("FROM ratings", "FROM new_ratings")


def examples(tables, sql):
    rows = tables.arrow(f"SELECT * FROM ({sql}) ORDER BY user_id, movie_id, label")
    return to_matrix(rows["features"]), rows["label"].to_numpy()


def assert_ridge_weights(spark, tables, sql):
    intercept, weights = fit_ridge_numpy(*examples(tables, sql), 0.3)
    feature_names = FeatureSpace.fit(
        *read_inputs(spark, tables.folder, "viewers", "movies")
    ).names
    expected = {
        "intercept": intercept,
        **dict(zip(feature_names, weights, strict=True)),
    }
    assert dict(tables.rows("SELECT * FROM result")) == pytest.approx(
        expected, abs=1e-8
    )


def test_ridge_weights_match_closed_form_solution(spark, tables):
    tables.run(spark, ranking.ridge_weights, "feature string, weight double")
    assert_ridge_weights(spark, tables, HISTORICAL_EXAMPLES_SQL)


def test_incremental_update_matches_full_retraining(spark, tables):
    tables.run(spark, streams.ridge_update_stream, "feature string, weight double")
    assert_ridge_weights(
        spark, tables, f"({HISTORICAL_EXAMPLES_SQL}) UNION ALL ({NEW_EXAMPLES_SQL})"
    )


def test_ridge_residuals_and_metrics_match_numpy(spark, tables):
    tables.run(
        spark,
        ranking.ridge_residuals,
        "user_id bigint, movie_id bigint, rating double, residual double, rmse double, r2 double",
    )
    features, labels = examples(tables, HISTORICAL_EXAMPLES_SQL)
    intercept, weights = fit_ridge_numpy(features, labels, 0.3)
    expected = labels - intercept - features @ weights
    result = tables.arrow("SELECT * FROM result ORDER BY user_id, movie_id, rating")
    assert np.allclose(result["residual"], expected, rtol=0, atol=1e-7)
    assert np.allclose(result["rmse"], rmse(expected))
    assert np.allclose(result["r2"], 1 - rmse(expected) ** 2 / labels.var())


def test_penalty_sweep_reports_train_and_holdout_rmse(spark, tables):
    schema = "penalty double, train_rmse double, holdout_rmse double"
    tables.run(spark, ranking.ridge_penalty_sweep, schema)
    train = examples(tables, HISTORICAL_EXAMPLES_SQL)
    holdout = examples(tables, NEW_EXAMPLES_SQL)
    expected = []
    for penalty in (0.003, 0.03, 0.3, 3):
        intercept, weights = fit_ridge_numpy(*train, penalty)
        expected.append(
            [penalty, *(rmse(y - intercept - x @ weights) for x, y in (train, holdout))]
        )
    assert np.allclose(
        tables.rows("SELECT * FROM result ORDER BY penalty"), expected, rtol=1e-8
    )


def test_reloaded_ranker_fits_train_split(spark, tables):
    tables.run(
        spark,
        ranking.train_ranker,
        "user_id bigint, movie_id bigint, rating double, split_name string, prediction double",
    )
    tables.assert_same(
        "SELECT user_id, movie_id, rating FROM result",
        f"SELECT user_id, movie_id, label FROM ({HISTORICAL_EXAMPLES_SQL})",
    )
    features, labels = examples(tables, HISTORICAL_EXAMPLES_SQL)
    result = tables.arrow("SELECT * FROM result ORDER BY user_id, movie_id, rating")
    is_train = np.array(result["split_name"]) == "train"
    errors = (labels - result["prediction"].to_numpy())[is_train]
    assert abs(is_train.mean() - 0.7) < 0.03
    assert abs(errors.mean()) < 1e-8

    intercept, weights = fit_ridge_numpy(features[is_train], labels[is_train], 0.3)
    errors_without_titles = (labels - intercept - features @ weights)[is_train]
    assert rmse(errors) <= 1.005 * rmse(errors_without_titles)


def test_training_report_covers_all_features_and_examples(spark, tables):
    tables.run(
        spark,
        ranking.ranker_training_report,
        "section string, name string, value double",
    )
    weights, train_metrics, test_metrics = (
        dict(tables.rows(f"SELECT name, value FROM result WHERE section = '{section}'"))
        for section in ("weight", "train", "test")
    )
    # One-hot categories come from the users stored in the feature table, not from all viewers.
    one_hot_features = tables.rows(
        f"""WITH {CATALOGUE}, stored AS (FROM viewers WHERE gender IS NOT NULL AND occupation >= 0)
        SELECT 'genre=' || genre FROM movie_genres
        UNION SELECT 'occupation=' || unnest(range(max(occupation))) FROM stored
        UNION (SELECT 'gender=' || gender FROM stored
               GROUP BY gender ORDER BY count(*), gender DESC OFFSET 1)"""
    )
    numeric_features = {"intercept", "age", "year", "tv1", "tv2", "tv3"}
    assert set(weights) == numeric_features | {name for (name,) in one_hot_features}
    assert train_metrics["examples"] + test_metrics["examples"] == len(
        tables.arrow(HISTORICAL_EXAMPLES_SQL)
    )
    assert 0 < train_metrics["r2"] < 1
    assert test_metrics["rmse"] == pytest.approx(train_metrics["rmse"], rel=0.05)


def test_factorisation_machine_outperforms_least_squares(spark, tables):
    schema = "feature string, weight double, factors array<double>"
    model = tables.run(spark, ranking.fm_ranker, schema)
    rows = tables.rows(f"""WITH {CATALOGUE}, {PROFILES}
        SELECT rating, age, release_year,
               ['intercept', 'gender=' || gender, 'occupation=' || occupation]
               || list_transform(genre_names, lambda g: 'genre=' || g)
        FROM ratings JOIN profiles USING (user_id) JOIN catalogue USING (movie_id)
        WHERE isfinite(rating)""")
    feature_index = {
        name: index for index, name in enumerate(model["feature"].to_pylist())
    }
    assert set(feature_index) == {"age", "year"}.union(
        *(indicators for *_, indicators in rows)
    )

    features = np.zeros((len(rows), len(feature_index)))
    labels = np.array([row[0] for row in rows])
    for vector, (_, age, year, indicators) in zip(features, rows):
        vector[[feature_index[name] for name in indicators]] = 1
        vector[[feature_index["age"], feature_index["year"]]] = age, year
    factors = to_matrix(model["factors"])
    assert factors.shape[1] == 8
    assert not factors[feature_index["intercept"]].any()
    interactions = ((features @ np.triu(factors @ factors.T, 1)) * features).sum(axis=1)
    errors = labels - features @ model["weight"].to_numpy() - interactions
    assert rmse(errors) < 0.999 * rmse(
        labels - features @ np.linalg.lstsq(features, labels)[0]
    )


def test_wide_and_deep_ranker_outperforms_ridge_on_holdout(spark, tables):
    schema = "user_id bigint, movie_id bigint, rating double, prediction double"
    tables.run(spark, ranking.wide_deep_ranker, schema)
    intercept, weights = fit_ridge_numpy(
        *examples(tables, HISTORICAL_EXAMPLES_SQL), 0.3
    )
    features, labels = examples(tables, NEW_EXAMPLES_SQL)
    errors = tables.arrow(
        "SELECT rating - prediction FROM result WHERE isfinite(rating)"
    )[0]
    assert len(errors) == len(labels)
    assert rmse(errors) < rmse(labels - intercept - features @ weights)
