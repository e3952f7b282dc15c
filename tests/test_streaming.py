"""Tests for streaming job restarts, crash recovery, replays and landing zone edge cases."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from matinee import schemas
from matinee.plans import inputs, streams_sql
from matinee.sources.tables import read_input, read_inputs, create_small_dataframe
from matinee.streaming.landing import read_rating_stream
from matinee.streaming.learning import IncrementalRidgeTrainer, UserFoldIn
from matinee.streaming.messages import MessageLanding
from matinee.streaming.popularity import ApproxRaterCounts, TrendingMovies
from matinee.streaming.ratings import BatchReport, LatestRatings, RatingLog
from matinee.streaming.replay import replay_ratings
from matinee.streaming.tables import HISTORY_BATCH_ID, BatchLog, UpsertTable
from tests.support import write_landing_file, collect_sorted_rows, session_settings


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def drain(spark, landing):
    return lambda job: job.drain(read_rating_stream(spark, str(landing)))


def crash_before_commit(job, drain):
    """Simulate a crash after a batch's output is written but before Spark commits the batch."""
    original_handle = job.handle

    def handle_then_fail(batch, batch_id):
        original_handle(batch, batch_id)
        raise OSError("the run dies here")

    job.handle = handle_then_fail
    with pytest.raises(StreamingQueryException, match="the run dies here"):
        drain(job)


def collect_recommendations(recommendations):
    movies_by_key = {}
    ranked_movies = recommendations.drop(
        "refresh_id", "prediction", "served_at", "source_name"
    )
    for *group_key, _, movie in collect_sorted_rows(ranked_movies):
        movies_by_key.setdefault(tuple(group_key), []).append(movie)
    return movies_by_key


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().isEmpty() and log.last().isEmpty()
    with pytest.raises(Exception, match="the write fails"):
        log.append(
            0, spark.range(9).filter("assert_true(id < 8, 'the write fails') IS NULL")
        )
    log.append(0, spark.range(1))
    assert collect_sorted_rows(log.append(0, spark.range(5))) == [(0,)]
    log.append(10, spark.range(7, 8))
    assert collect_sorted_rows(log.last(through=9)) == [(0,)]
    assert collect_sorted_rows(spark.read.parquet(log.path)) == [(0, 0), (7, 10)]


def test_upsert_table_reads_latest_snapshot_and_later_batches(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, snapshot_after=2
    )
    for batch_id in (HISTORY_BATCH_ID, 0, 1, 2, 2, 3, 4, 4, 5, 6):
        changes = create_small_dataframe(
            spark, [(0, 1), (batch_id + 1, 1)], "id bigint, n bigint"
        )
        table.upsert(batch_id, changes)
    assert list(table.snapshots.folders()) == [1, 4]
    assert collect_sorted_rows(table.read()) == [(0, 9)] + [(n, 1) for n in range(1, 8)]
    assert collect_sorted_rows(table.read(through=2)) == [
        (0, 5),
        (1, 1),
        (2, 1),
        (3, 1),
    ]

    superseded = table.superseded_folders()
    input_files = table.read().inputFiles()
    expected = ["_snapshots/batch_id=1", *(f"batch_id={n}" for n in range(5))]
    assert superseded == [f"{tmp_path}/{name}" for name in expected]
    assert not any(folder in file for folder in superseded for file in input_files)
    assert spark.read.parquet(table.path).count() == 16


def test_rating_log_ingests_only_parquet_files_in_numbered_folders(
    spark, tmp_path, landing, drain
):
    job = RatingLog(spark, str(tmp_path / "job"))
    assert drain(job).result().isEmpty()
    write_landing_file(landing, 100, [])
    assert not drain(job).log.folders()

    write_landing_file(landing, 200, [(1, 2, 3.0, 4)] * 2)
    write_landing_file(landing, 200, [(None, None, None, None)], "part-1.parquet")
    write_landing_file(landing, 200, [(7, 7, 7.0, 7)], "part-2.parquet.copying")
    for name in ("incoming", "300.partial"):
        write_landing_file(landing, name, [(8, 8, 8.0, 8)])
    expected = [(None, None, None, None, 200), (1, 2, 3.0, 4, 200), (1, 2, 3.0, 4, 200)]
    assert collect_sorted_rows(drain(job).result()) == expected


def test_consumed_files_can_be_archived(spark, tmp_path, landing):
    job = RatingLog(spark, str(tmp_path / "job"))
    with session_settings(
        spark, {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
    ):
        for batch_at in (100, 200, 300):
            write_landing_file(landing, batch_at, [(1, 2, 3.0, batch_at)])
            job.drain(
                read_rating_stream(
                    spark, str(landing), archive=str(tmp_path / "archive")
                )
            )
    assert job.result().count() == 3
    assert list((tmp_path / "archive").rglob("100/*.parquet"))
    assert not list(landing.glob("100/*.parquet"))


def test_running_stream_picks_up_new_folders(spark, tmp_path, landing):
    job = RatingLog(spark, str(tmp_path / "job"))
    landing.mkdir()
    query = job.start(read_rating_stream(spark, str(landing)), every="100 milliseconds")
    try:
        for batch_at in (100, 200):
            write_landing_file(tmp_path / "incoming", batch_at, [(1, 2, 3.0, 4)])
            (tmp_path / "incoming" / str(batch_at)).rename(landing / str(batch_at))
            # The first call may return after a trigger that listed the folders before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert len(job.log.folders()) == 2


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (RatingLog, [(1, 5, 2.0, 10, 200), (1, 5, 4.0, 20, 100), (2, 5, 1.0, 30, 200)]),
        (BatchReport, [(100, 1, 1, 1, 1), (200, 2, 2, 1, 3)]),
        (LatestRatings, [(1, 5, 4.0, 20, 2), (2, 5, 1.0, 30, 1)]),
        (TrendingMovies, [(0, 1, 5, 2)]),
    ],
)
def test_replay_after_crash_does_not_double_count(
    spark, tmp_path, landing, drain, kind, expected
):
    folder = str(tmp_path / "job")
    write_landing_file(landing, 100, [(1, 5, 4.0, 20)])
    crash_before_commit(kind(spark, folder), drain)
    write_landing_file(landing, 200, [(1, 5, 2.0, 10), (2, 5, 1.0, 30)])
    assert collect_sorted_rows(drain(kind(spark, folder)).result()) == expected


@pytest.mark.parametrize(
    "kind", [IncrementalRidgeTrainer, UserFoldIn, ApproxRaterCounts]
)
def test_restart_from_history_and_replay_are_idempotent(spark, awkward, tmp_path, kind):
    history, batch, factors = read_inputs(
        spark, awkward.folder, "ratings", "new_ratings", "movie_factors"
    )

    def run_job():
        if kind is UserFoldIn:
            job = kind(spark, str(tmp_path), history, factors)
        else:
            extra_args = (
                [inputs.build_feature_space(spark, awkward.folder)]
                if kind is IncrementalRidgeTrainer
                else []
            )
            job = kind(spark, str(tmp_path), *extra_args).start_from(history)
        job.handle(batch, 0)
        return collect_sorted_rows(job.result())

    assert run_job() == run_job() != []


def test_valid_messages_are_ingested_once_in_order_and_invalid_are_quarantined(
    spark, tmp_path, landing
):
    job = MessageLanding(spark, str(tmp_path / "job"), str(landing))
    batches = [["", "x,2"], ["1,2,3.5,4,extra", "1,2,3.5,4", " 1,2"], ["+5,6,?"]]
    for batch_id in (0, 1, 1, 2):
        assert job.result().isEmpty() == (not job.seconds.folders())
        job.handle(
            create_small_dataframe(spark, zip(batches[batch_id]), schemas.RAW_LINES),
            batch_id,
        )
    first, duplicate, second = collect_sorted_rows(job.result())
    assert (first[:4], second[:4]) == ((1, 2, 3.5, 4), (5, 6, None, None))
    assert first == duplicate and first[4] < second[4]
    assert collect_sorted_rows(job.quarantine.read()) == [("",), (" 1,2",), ("x,2",)]


def test_backlog_is_processed_one_folder_per_batch(spark, awkward, tmp_path):
    ratings = read_input(spark, awkward.folder, "new_ratings")
    job = BatchReport(spark, str(tmp_path))
    awkward.keep(replay_ratings(ratings, job))
    assert len(job.table.folders()) == 5
    awkward.assert_same("SELECT * FROM result", streams_sql.LANDED_BATCH_REPORT)


def test_weights_are_saved_after_every_batch(spark, awkward, tmp_path):
    job = IncrementalRidgeTrainer(
        spark, str(tmp_path), inputs.build_feature_space(spark, awkward.folder)
    )
    replay_ratings(read_input(spark, awkward.folder, "new_ratings"), job)
    assert len(job.weights.folders()) == awkward.value(
        "SELECT count(DISTINCT batch_at) FROM new_ratings"
    )
