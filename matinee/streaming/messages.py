"""Ingest raw rating messages into the landing area, one folder per batch."""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import schemas
from matinee.functions.ratings import has_ids
from matinee.sources.files import exists, publish_folder
from matinee.sources.raw_files import parse_csv_fields
from matinee.sources.scratch import materialize
from matinee.sources.tables import create_small_dataframe
from matinee.streaming.job import StreamJob
from matinee.streaming.landing import read_landed_ratings
from matinee.streaming.tables import BatchLog


class MessageLanding(StreamJob):
    """Parse `raw_line` messages, land those with user and movie IDs, and quarantine the rest.

    Each folder is named after its landing time in epoch seconds, or the next unused second. The
    timestamp is recorded before the folder is published, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, landing_path: str):
        super().__init__(spark, folder)
        self.landing = landing_path
        self.seconds = BatchLog(spark, f"{folder}/seconds", "batch_at bigint")
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", schemas.RAW_LINES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fields = parse_csv_fields(F.col("raw_line"), schemas.RATINGS)
        parsed = materialize(batch.select("raw_line", *fields), "messages")
        self.quarantine.append(batch_id, parsed.filter(~has_ids()).select("raw_line"))
        ratings = parsed.filter(has_ids()).drop("raw_line")
        if ratings.isEmpty():
            return
        target_path = f"{self.landing}/{self._second_of(batch_id)}"
        if not exists(self.spark, target_path):
            staging_path = f"{self.landing}/_staging/{uuid.uuid4().hex}"
            ratings.write.parquet(staging_path)
            publish_folder(self.spark, staging_path, target_path)

    def result(self) -> DataFrame:
        if not self.seconds.folders():
            return create_small_dataframe(self.spark, [], schemas.LANDED_RATINGS)
        return read_landed_ratings(self.spark, self.landing)

    def _second_of(self, batch_id: int) -> int:
        (previous_timestamp,) = self.seconds.last(through=batch_id - 1).first() or (0,)
        next_timestamp = max(int(time.time()), previous_timestamp + 1)
        timestamp_df = create_small_dataframe(
            self.spark, [(next_timestamp,)], self.seconds.schema
        )
        return self.seconds.append(batch_id, timestamp_df).first()["batch_at"]
