"""The landing area: one folder of Parquet files per batch of ratings, named by its epoch second."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import schemas

_FOLDER_GLOB = "{[0-9],-[0-9]}*"
_FOLDER_TIMESTAMP_PATTERN = r"/(-?[0-9]+)/[^/]+\z"


def read_rating_stream(
    spark: SparkSession, landing_path: str, archive: str | None = None
) -> DataFrame:
    """Read the landed ratings as a stream, with their folder's timestamp as `batch_at`.

    Other folders and files are ignored. Producers should stage a folder elsewhere and rename it
    into place, so that partial writes are never visible. If `archive` is set,
    Spark moves consumed files there some time after they have been processed.
    """
    reader = spark.readStream.schema(schemas.RATINGS).option(
        "pathGlobFilter", "*.parquet"
    )
    # By default Spark skips files a week older than the newest, which would drop late folders.
    reader = reader.option("maxFileAge", "36500d")
    if archive is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive)
    return _with_batch_timestamp(reader.parquet(f"{landing_path}/{_FOLDER_GLOB}"))


def read_landed_ratings(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all ratings currently in the landing area as a static DataFrame."""
    reader = spark.read.schema(schemas.RATINGS).option("pathGlobFilter", "*.parquet")
    return _with_batch_timestamp(reader.parquet(f"{landing_path}/{_FOLDER_GLOB}"))


def _with_batch_timestamp(ratings: DataFrame) -> DataFrame:
    batch_at = F.regexp_extract(
        "_metadata.file_path", _FOLDER_TIMESTAMP_PATTERN, 1
    ).try_cast("bigint")
    return ratings.withColumn("batch_at", batch_at).filter(
        F.col("batch_at").isNotNull()
    )
