"""Unit tests for the models, using purpose-built input rows."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from matinee import schemas
from matinee.models.linear import LinearRanker
from matinee.models.mllib_formats import import_ranker
from matinee.models.moments import Moments
from matinee.models.ridge import fit_ranker
from matinee.operators.features import FeatureSpace, UserLayout
from matinee.sources.tables import read_inputs, create_small_dataframe
from tests.support import (
    rmse,
    collect_sorted_rows,
)

VIEWERS = [
    (1, "M", 20, 0, "01234"),
    (2, "M", 30, 1, None),
    (3, "F", 50, 2, ""),
    (4, "F", None, 0, ""),
]
MOVIES = [
    (1, "Red Kite (1990)", "A|Sci-Fi"),
    (2, "Red Sky (2000)", "a"),
    (3, "Sky (1994)", "A"),
]


@pytest.fixture
def space(spark):
    viewers = create_small_dataframe(spark, VIEWERS, schemas.VIEWERS)
    return FeatureSpace.fit(
        viewers, create_small_dataframe(spark, MOVIES, schemas.MOVIES)
    )


def create_ratings_df(spark, rows):
    return create_small_dataframe(spark, [(*row, 0) for row in rows], schemas.RATINGS)


def generate_synthetic_ratings(count, seed):
    """Generate ratings that are high when the user and movie IDs have the same parity.

    Movie 0 is a hot key with a third of the rows, including duplicate user-movie pairs.
    """
    rng = np.random.default_rng(seed)
    users = rng.integers(150, size=count)
    movies = rng.integers(60, size=count) * (rng.random(count) > 1 / 3)
    ratings = np.where((users - movies) % 2, 1, 5) + rng.normal(0, 0.1, count)
    return list(zip(users.tolist(), movies.tolist(), ratings.tolist()))


def test_features_have_fixed_order_and_drop_last_category(spark, space):
    assert space.names == [
        *["age", "gender=F", "occupation=0", "occupation=1"],
        *["genre=A", "genre=Sci-Fi", "genre=a", "year"],
    ]
    invalid_rows = [(4, 1, 3.0), (1, 9, 3.0), (1, 1, None)]
    ratings = create_ratings_df(spark, [(1, 1, 4.0), (3, 2, 2.0), *invalid_rows])
    assert collect_sorted_rows(space.examples(ratings)) == [
        (1, 1, 4.0, [20, 0, 1, 0, 1, 1, 0, 1990]),
        (3, 2, 2.0, [50, 1, 0, 0, 0, 0, 1, 2000]),
    ]


def test_oversized_occupation_code_is_rejected(spark):
    with pytest.raises(ValueError, match="too large"):
        UserLayout.fit(
            create_small_dataframe(
                spark, [(1, "M", 20, 2**31 - 1, "")], schemas.VIEWERS
            )
        )


@pytest.mark.parametrize("elastic_net", [0.0, 0.1])
def test_weights_and_metrics_match_mllib(spark, awkward, tmp_path, elastic_net):
    ratings, viewers, movies = read_inputs(
        spark, awkward.folder, "ratings", "viewers", "movies"
    )
    space = FeatureSpace.fit(viewers, movies)
    ranker, report = fit_ranker(ratings, space, elastic_net=elastic_net)
    examples = space.examples(ratings).withColumn(
        "features", array_to_vector("features")
    )
    model = LinearRegression(regParam=0.3, elasticNetParam=elastic_net, maxIter=10).fit(
        examples
    )
    model.save(str(tmp_path / "mllib"))
    imported = import_ranker(str(tmp_path / "mllib"), space.names)
    assert ranker.weights == pytest.approx(imported.weights, abs=1e-9)
    metrics = (
        model.summary.numInstances,
        model.summary.rootMeanSquaredError,
        model.summary.r2,
    )
    assert metrics == pytest.approx((report.examples, report.rmse, report.r2))

    ranker.save(spark, str(tmp_path / "ranker"))
    reloaded = LinearRanker.load(spark, str(tmp_path / "ranker"))
    assert reloaded == ranker
    reloaded.require_layout(space)


def test_constant_ratings_fit_intercept_only_ranker(spark, space):
    ratings = create_ratings_df(spark, [(1, 1, 3.3), (2, 2, 3.3), (3, 3, 3.3)])
    moments = Moments.of(space.examples(ratings), space.names)
    expected = {"intercept": 3.3, **dict.fromkeys(space.names, 0)}
    assert moments.ridge().weights == pytest.approx(expected)
    assert moments.r2(moments.ridge()) is None


def test_empty_training_set_has_no_rmse_and_fails_to_fit(spark, space):
    unmatched_ratings = create_ratings_df(spark, [(404, 1, 3.0)])
    assert (
        Moments.of(space.examples(unmatched_ratings), space.names).rmse(
            LinearRanker({})
        )
        is None
    )
    with pytest.raises(ValueError, match="no rating"):
        fit_ranker(unmatched_ratings, space)


def test_score_drops_keeps_or_raises_on_missing_features(spark, space):
    ranker = LinearRanker(
        {"intercept": 1.0, "age": 0.5, "gender=M": 2.0, "genre=Sci-Fi": 0.25}
    )
    pairs = create_small_dataframe(
        spark, [(1, 1), (4, 1)], "user_id bigint, movie_id bigint"
    )

    def collect_scores(on_missing):
        return collect_sorted_rows(
            ranker.score(pairs, space.profiles, space.catalogue, on_missing)
        )

    assert collect_scores("drop") == [(1, 1, 13.25)]
    assert collect_scores("keep") == [(1, 1, 13.25), (4, 1, None)]
    with pytest.raises(
        SparkRuntimeException, match="no features for user 4 and movie 1"
    ):
        collect_scores("error")
    with pytest.raises(ValueError, match="other features"):
        ranker.require_layout(space)
