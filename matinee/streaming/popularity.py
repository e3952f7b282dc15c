"""Streaming jobs that maintain movie popularity metrics."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.defaults import NUM_RECOMMENDATIONS
from matinee.functions.ratings import has_ids, round_down
from matinee.operators.ordering import top_k
from matinee.sources.scratch import materialize, scratch_scope
from matinee.streaming.job import AggregateJob, StreamJob
from matinee.streaming.tables import UpsertTable

_SECONDS_PER_HOUR = 3600

# A sketch has 2^12 registers: about 2 KB at most, for a standard error of 1.6% at most.
_HLL_PRECISION = 12


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to drop repeated bot votes before the shuffle.

    Streaming `dropDuplicates` only removes duplicates after shuffling them.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(batch.column_names).aggregate(
            []
        ).to_batches()


class TrendingMovies(StreamJob):
    """Track the top movies by distinct rater count for each event-time hour.

    Spark's state store deduplicates raters and holds the counts. There is no watermark, because
    late ratings must always be counted. Counts never decrease, so an hour's top-k can be computed
    from its previous top-k and the counts updated by the batch.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, list_length: int = NUM_RECOMMENDATIONS
    ):
        super().__init__(spark, folder)
        self.list_length = list_length
        schema = "hour_start bigint, list_rank int, movie_id bigint, raters bigint"
        self.lists = UpsertTable(spark, f"{folder}/lists", schema, self._top_lists)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        hour = round_down("rated_at", _SECONDS_PER_HOUR).alias("hour_start")
        votes = stream.select(hour, "movie_id", "user_id").dropna()
        counts = (
            votes.mapInArrow(_deduplicate_batches, votes.schema)
            .dropDuplicates()
            .groupBy("hour_start", "movie_id")
            .agg(F.count("*").alias("raters"))
        )
        return super().start(counts, every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # State is only committed once the batch is fully consumed, so replays must read it too.
        with scratch_scope(self.spark):
            self.process(materialize(self._top_lists(batch), "trending"), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.lists.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.lists.read()

    def _top_lists(self, counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("hour_start", "movie_id").agg(
            F.max("raters").alias("raters")
        )
        top_movies = top_k(
            latest_counts,
            self.list_length,
            ["hour_start"],
            [F.desc("raters"), "movie_id"],
        )
        return top_movies.select("hour_start", "list_rank", "movie_id", "raters")


class ApproxRaterCounts(AggregateJob):
    """Track each movie's exact rating count and a HyperLogLog estimate of its distinct raters."""

    schema = "movie_id bigint, rating_count bigint, sketch binary"

    def summarise(self, batch: DataFrame) -> DataFrame:
        sketch = F.hll_sketch_agg("user_id", _HLL_PRECISION).alias("sketch")
        by_movie = batch.filter(has_ids()).groupBy("movie_id")
        return by_movie.agg(F.count("*").alias("rating_count"), sketch)

    def merge(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("movie_id").agg(
            F.sum("rating_count").alias("rating_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )

    def result(self) -> DataFrame:
        estimate = F.least(F.hll_sketch_estimate("sketch"), "rating_count").alias(
            "raters_estimate"
        )
        return self.table.read().select("movie_id", "rating_count", estimate)
