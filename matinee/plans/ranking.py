"""Ranker training and scoring queries."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.ratings import rmse
from matinee.jobs.models import import_models, train_rank, use_rank
from matinee.models.factorisation_machine import FactorisationMachine
from matinee.models.factors import FactorModel
from matinee.models.linear import LinearRanker
from matinee.models.mllib_formats import export_factor_model, export_ranker
from matinee.models.moments import Moments
from matinee.models.ridge import fit_ranker
from matinee.models.wide_deep import WideDeepRanker
from matinee.operators.features import FeatureSpace
from matinee.operators.history import get_rated_pairs
from matinee.operators.profiles import with_imputed_profiles
from matinee.plans import inputs
from matinee.schemas import USER_MOVIE_KEYS
from matinee.sources.scratch import materialize, new_scratch_path
from matinee.sources.tables import read_input, read_inputs, create_small_dataframe

PENALTY_GRID = (0.003, 0.03, 0.3, 3.0)


def train_ranker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write features and a train/test split, fit and reload the ranker, and score both splits."""
    workspace = inputs.create_workspace_with_features(spark, sf_dir, split=True)
    train_rank(spark, workspace)
    scored = use_rank(spark, workspace, workspace.read_splits(spark).drop("rated_at"))
    return scored.select(*USER_MOVIE_KEYS, "rating", "split_name", "prediction")


def ranker_training_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the ranker with title embeddings and report its weights and metrics.

    `section` is `weight`, `objective` (keyed by iteration), `train` or `test`.
    """
    workspace = inputs.create_workspace_with_features(spark, sf_dir, split=True)
    feature_space = workspace.read_features(spark)
    ranker, report = fit_ranker(workspace.read_train(spark), feature_space)
    test_predictions = ranker.score(
        workspace.read_test(spark), feature_space.profiles, feature_space.catalogue
    )
    test_count, test_rmse = test_predictions.agg(F.count("*"), rmse()).first()
    train_metrics = asdict(report)
    sections = {
        "weight": ranker.weights,
        "objective": dict(enumerate(train_metrics.pop("objective_history"))),
        "train": train_metrics,
        "test": {"examples": test_count, "rmse": test_rmse},
    }
    rows = [
        (section, str(name), value)
        for section, values in sections.items()
        for name, value in values.items()
    ]
    return create_small_dataframe(
        spark, rows, "section string, name string, value double"
    )


def _compute_history_moments(
    spark: SparkSession, sf_dir: str
) -> tuple[FeatureSpace, Moments]:
    feature_space = inputs.build_feature_space(spark, sf_dir)
    return feature_space, Moments.of(
        feature_space.examples(inputs.read_partitioned_ratings(spark, sf_dir)),
        feature_space.names,
    )


def ridge_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the ridge ranker on profile, genre and year features, and return its weights."""
    _, moments = _compute_history_moments(spark, sf_dir)
    return moments.ridge().to_table(spark)


def ridge_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ridge ranker's residual per training example, with overall RMSE and R-squared."""
    feature_space, moments = _compute_history_moments(spark, sf_dir)
    ranker = moments.ridge()
    metrics = {"rmse": moments.rmse(ranker), "r2": moments.r2(ranker)}
    return ranker.residuals(
        read_input(spark, sf_dir, "ratings"), feature_space
    ).withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def ridge_penalty_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare training and holdout RMSE across L2 penalties, reading each table only once."""
    feature_space, train = _compute_history_moments(spark, sf_dir)
    holdout = Moments.of(
        feature_space.examples(read_input(spark, sf_dir, "new_ratings")),
        feature_space.names,
    )
    rankers = {penalty: train.ridge(penalty) for penalty in PENALTY_GRID}
    rows = [
        (penalty, train.rmse(ranker), holdout.rmse(ranker))
        for penalty, ranker in rankers.items()
    ]
    return create_small_dataframe(
        spark, rows, "penalty double, train_rmse double, holdout_rmse double"
    )


def fm_ranker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a factorisation machine, save it, and return the reloaded weights and factors."""
    feature_space = FeatureSpace.observed(
        *read_inputs(spark, sf_dir, "viewers", "movies", "ratings")
    )
    path = new_scratch_path(spark, "factorisation-machine")
    FactorisationMachine.fit(
        inputs.read_partitioned_ratings(spark, sf_dir), feature_space
    ).save(spark, path)
    return FactorisationMachine.load(spark, path).to_table(spark)


def wide_deep_ranker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a Wide & Deep ranker on the rating history, reload it and predict the new ratings."""
    feature_space = FeatureSpace.observed(
        *read_inputs(spark, sf_dir, "viewers", "movies", "ratings")
    )
    path = new_scratch_path(spark, "wide-deep")
    WideDeepRanker.fit(
        inputs.read_partitioned_ratings(spark, sf_dir), feature_space
    ).save(spark, path)
    prediction = WideDeepRanker.load(spark, path).prediction().alias("prediction")
    pairs = feature_space.with_features(read_input(spark, sf_dir, "new_ratings"))
    return pairs.select(*USER_MOVIE_KEYS, "rating", prediction)


def score_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use the serving ranker to score every rated user-movie pair that has features."""
    ranker, profiles, catalogue = inputs.load_serving_ranker(spark, sf_dir)
    pairs = read_input(spark, sf_dir, "ratings").select(*USER_MOVIE_KEYS, "rating")
    return ranker.score(pairs, profiles, catalogue)


def score_cold_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the newly rated pairs of all users, imputing missing profile fields."""
    ranker, _, catalogue = inputs.load_serving_ranker(spark, sf_dir)
    new_ratings, viewers = read_inputs(spark, sf_dir, "new_ratings", "viewers")
    return (
        with_imputed_profiles(get_rated_pairs(new_ratings), viewers)
        .join(catalogue.select("movie_id", ranker.movie_term()), "movie_id")
        .select(
            *USER_MOVIE_KEYS,
            (F.col("filled_fields") > 0).alias("imputed"),
            (ranker.user_term() + F.col("movie_term")).alias("prediction"),
        )
    )


def import_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the ranker and factor model through MLlib formats and score newly rated pairs.

    A score is null if the user or movie is unknown to the corresponding model.
    """
    ranker, profiles, catalogue = inputs.load_serving_ranker(spark, sf_dir)
    ranker_path = new_scratch_path(spark, "linear")
    factors_path = new_scratch_path(spark, "factors")
    features = export_ranker(spark, ranker, ranker_path)
    id_tables = export_factor_model(
        inputs.load_factor_model(spark, sf_dir), factors_path
    )

    workspace = inputs.create_workspace(spark)
    import_models(spark, workspace, ranker_path, features, factors_path, *id_tables)
    pairs = materialize(
        get_rated_pairs(read_input(spark, sf_dir, "new_ratings")), "pairs"
    )
    ranker_scores = LinearRanker.load(spark, workspace.ranker).score(
        pairs, profiles, catalogue, "keep"
    )
    factor_model = FactorModel.load(spark, workspace.factor_model)
    scored = factor_model.predict(
        ranker_scores.toDF(*USER_MOVIE_KEYS, "rank_score"), cold_start="keep"
    )
    return scored.withColumnRenamed("prediction", "recall_score")
