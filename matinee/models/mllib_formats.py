"""Import and export models in Spark MLlib's native formats.

These formats have no feature names and support only 32-bit ids, so a feature list and id mapping
tables accompany the model directories.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import Vectors
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.models.factors import FactorModel
from matinee.models.linear import LinearRanker
from matinee.operators.features import INTERCEPT
from matinee.operators.ordering import with_global_row_number
from matinee.sources.files import require_paths_absent, write_json
from matinee.sources.tables import write_table

# The class names that MLlib expects in model metadata.
_LINEAR_CLASS = "org.apache.spark.ml.regression.LinearRegressionModel"
_FACTOR_CLASS = "org.apache.spark.ml.recommendation.ALSModel"


def import_ranker(path: str, features: Sequence[str]) -> LinearRanker:
    """Load a `LinearRegressionModel` as a ranker, mapping coefficients to `features` in order."""
    model = LinearRegressionModel.load(path)
    weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return LinearRanker({INTERCEPT: model.intercept, **dict(weights)})


def import_factor_model(
    path: str, user_ids: DataFrame | None = None, movie_ids: DataFrame | None = None
) -> FactorModel:
    """Load an `ALSModel`. Optional tables map its `id` back to `user_id` or `movie_id`."""
    model = ALSModel.load(path)

    def restore_ids(factors: DataFrame, key: str, ids: DataFrame | None) -> DataFrame:
        keyed = (
            factors.withColumn(key, F.col("id"))
            if ids is None
            else factors.join(ids, "id")
        )
        return keyed.select(
            F.col(key).cast("bigint"), F.col("features").alias("factors")
        )

    return FactorModel(
        restore_ids(model.userFactors, "user_id", user_ids),
        restore_ids(model.itemFactors, "movie_id", movie_ids),
    )


def export_ranker(spark: SparkSession, ranker: LinearRanker, path: str) -> list[str]:
    """Save a `LinearRegressionModel` and return the feature names in coefficient order."""
    require_paths_absent(spark, path)
    features = [name for name in ranker.weights if name != INTERCEPT]
    coefficients = Vectors.dense([ranker.weights[name] for name in features])
    row = (ranker.weights.get(INTERCEPT, 0.0), coefficients, 1.0)
    data = spark.createDataFrame([row], ["intercept", "coefficients", "scale"])
    write_table(data.coalesce(1), f"{path}/data")
    _write_metadata(spark, path, {"class": _LINEAR_CLASS})
    return features


def export_factor_model(model: FactorModel, path: str) -> list[DataFrame]:
    """Save an `ALSModel` with zero-based ids and return the user and movie id mapping tables."""
    spark, id_tables = model.users.sparkSession, []
    require_paths_absent(spark, path)
    factor_tables = [
        (model.users, "user_id", "user"),
        (model.movies, "movie_id", "item"),
    ]
    for factors, key, name in factor_tables:
        indexed = with_global_row_number(factors, [key]).withColumn(
            "id", F.col("number").cast("int")
        )
        features = F.col("factors").cast("array<float>").alias("features")
        write_table(indexed.select("id", features), f"{path}/{name}Factors")
        id_tables.append(write_table(indexed.select("id", key), f"{path}/{key}s"))
    rank = model.movies.agg(F.max(F.size("factors"))).first()[0] or 0
    _write_metadata(spark, path, {"class": _FACTOR_CLASS, "rank": rank})
    return id_tables


def _write_metadata(
    spark: SparkSession, path: str, model_fields: Mapping[str, object]
) -> None:
    common_fields = {"timestamp": 0, "sparkVersion": spark.version, "uid": "matinee"}
    metadata = {**model_fields, **common_fields, "paramMap": {}, "defaultParamMap": {}}
    write_json(spark, f"{path}/metadata/part-00000", metadata, indent=None)
