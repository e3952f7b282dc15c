"""Training for the linear ranker."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from matinee.defaults import RIDGE_MAX_ITERATIONS, RIDGE_REG_PARAM
from matinee.models.linear import LinearRanker
from matinee.models.moments import Moments
from matinee.operators.features import INTERCEPT, FeatureSpace, Ratings
from matinee.operators.partitioning import ensure_min_partitions
from matinee.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingReport:
    """Metrics computed on the training set. `r2` is None if the ratings are constant."""

    examples: int
    iterations: int
    objective_history: list[float]
    rmse: float
    r2: float | None


def fit_ranker(
    ratings: Ratings,
    feature_space: FeatureSpace,
    reg_param: float = RIDGE_REG_PARAM,
    elastic_net: float = 0.0,
    max_iterations: int = RIDGE_MAX_ITERATIONS,
) -> tuple[LinearRanker, TrainingReport]:
    """Fit a linear ranker with an intercept and return it with its training report.

    Features are standardised for fitting, but the returned weights apply to unscaled features.

    Pure ridge regression is solved in closed form from a single pass over the ratings and, as in
    MLlib, reports zero iterations and an objective of 0. An L1 term uses MLlib's iterative solver.
    """
    if isinstance(ratings, DataFrame):
        ratings = ensure_min_partitions(ratings)
    examples = feature_space.examples(ratings).select("label", "features")
    if elastic_net:
        examples = materialize(examples, "examples")
    moments = Moments.of(examples, feature_space.names)
    if not moments.count:
        raise ValueError("no rating has the features to learn from")
    if elastic_net:
        regression = LinearRegression(
            regParam=reg_param, elasticNetParam=elastic_net, maxIter=max_iterations
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        weights = dict(
            zip(feature_space.names, model.coefficients.toArray().tolist(), strict=True)
        )
        ranker = LinearRanker({INTERCEPT: model.intercept, **weights})
        solver_stats = model.summary.totalIterations, list(
            model.summary.objectiveHistory
        )
    else:
        ranker = moments.ridge(reg_param)
        solver_stats = (0, [0.0])
    metrics = moments.rmse(ranker), moments.r2(ranker)
    return ranker, TrainingReport(moments.count, *solver_stats, *metrics)
