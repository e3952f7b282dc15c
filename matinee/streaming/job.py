"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.lookups import limit_broadcast_size
from matinee.sources.files import list_partition_folders
from matinee.sources.scratch import new_scratch_path, scratch_scope
from matinee.streaming.tables import HISTORY_BATCH_ID, UpsertTable

# A batch id combines Spark's micro-batch id with the batch's index within that micro-batch. The ids
# between consecutive batches are reserved for work that is not triggered by incoming data.
IDS_PER_BATCH = 1 << 12
_IDS_PER_MICRO_BATCH = 1 << 32


def _split_landed_batches(df: DataFrame) -> Iterator[DataFrame]:
    """Yield each landing folder's rows, oldest first. Input without `batch_at` is one batch."""
    if "batch_at" not in df.columns:
        if not df.isEmpty():
            yield df
        return
    spark = df.sparkSession
    backlog_path = new_scratch_path(spark, "backlog")
    df.write.partitionBy("batch_at").parquet(backlog_path)
    for folder in list_partition_folders(spark, backlog_path, "batch_at").values():
        yield spark.read.schema(df.schema).option("basePath", backlog_path).parquet(
            folder
        )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one shared folder.

    It holds no other state between batches, so a new instance on the same folder resumes where the
    previous one stopped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a nonempty batch and persist its output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result computed so far."""

    def handle(self, df: DataFrame, micro_batch_id: int) -> None:
        """Process a micro-batch one landing folder at a time, regardless of backlog size."""
        with scratch_scope(self.spark):
            for index, batch in enumerate(_split_landed_batches(df)):
                with scratch_scope(self.spark):
                    self.process(
                        batch,
                        micro_batch_id * _IDS_PER_MICRO_BATCH + index * IDS_PER_BATCH,
                    )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `30 seconds`, or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.handle)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
        return self


class AggregateJob(StreamJob):
    """A job whose result is computed by merging per-batch partial aggregates.

    Subclasses define the aggregates' `schema`, `summarise` and `merge`. The result is independent
    of arrival order, late data and batch boundaries, and no batch reads an earlier one.
    """

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.merge)

    @abstractmethod
    def summarise(self, batch: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one batch."""

    @abstractmethod
    def merge(self, summaries: DataFrame) -> DataFrame:
        """Merge the partial aggregates of multiple batches."""

    def start_from(self, history: DataFrame) -> Self:
        """Backfill the table from historical rows, unless a previous run already did."""
        if not self.table.folders():
            self.process(history, HISTORY_BATCH_ID)
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with limit_broadcast_size(self.spark, batch.sparkSession):
            self.table.upsert(batch_id, self.summarise(batch))

    def result(self) -> DataFrame:
        return self.table.read()
