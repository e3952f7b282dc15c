"""Backfill helpers that replay a stored table through a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.sources.files import list_partition_folders, publish_folder
from matinee.sources.scratch import new_scratch_path
from matinee.streaming.job import StreamJob
from matinee.streaming.landing import read_rating_stream


def replay_ratings(ratings: DataFrame, job: StreamJob) -> DataFrame:
    """Replay ratings through a new job, one folder per `batch_at`, and return its result.

    The job processes one folder at a time, in timestamp order. It stops after the first half and
    restarts from its checkpoint for the rest.
    """
    spark = ratings.sparkSession
    base_path = new_scratch_path(spark, "landing")
    ratings.hint("rebalance", "batch_at").write.partitionBy("batch_at").parquet(
        f"{base_path}/staged"
    )
    folders = list(
        list_partition_folders(spark, f"{base_path}/staged", "batch_at").items()
    )
    for backlog in filter(
        None, (folders[: len(folders) // 2], folders[len(folders) // 2 :])
    ):
        for batch_at, staging_path in backlog:
            publish_folder(spark, staging_path, f"{base_path}/landed/{batch_at}")
        job.drain(read_rating_stream(spark, f"{base_path}/landed"))
    return job.result()


def replay_table(df: DataFrame, job: StreamJob) -> DataFrame:
    """Replay an unbatched table through a new job in two halves, restarting between them."""
    spark = df.sparkSession
    base_path = new_scratch_path(spark, "arrivals")
    split_df = df.withColumn("half", F.pmod(F.xxhash64(*df.columns), F.lit(2)))
    split_df.write.partitionBy("half").parquet(f"{base_path}/staged")
    for half, staging_path in list_partition_folders(
        spark, f"{base_path}/staged", "half"
    ).items():
        publish_folder(spark, staging_path, f"{base_path}/arrived/{half}")
        job.drain(spark.readStream.schema(df.schema).parquet(f"{base_path}/arrived/*"))
    return job.result()
