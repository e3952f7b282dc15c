"""Tests that streaming jobs do not broadcast a large profiles table on every micro-batch."""

import pytest

from matinee import schemas
from matinee.models.linear import LinearRanker
from matinee.operators.features import FeatureSpace
from matinee.operators.lookups import limit_broadcast_size
from matinee.sources.scratch import materialize
from matinee.sources.tables import create_small_dataframe
from matinee.streaming import learning

NUM_PROFILES = 600_000
RANKER = LinearRanker({"year": 1.0})
ADAPTIVE_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@pytest.fixture
def space(spark):
    columns = "xxhash64(id) AS user_id", "'F' AS gender", "30 AS age", "1 AS occupation"
    profiles = materialize(spark.range(NUM_PROFILES).selectExpr(*columns), "profiles")
    columns = "id AS movie_id", "array('A') AS genres", "int(id) AS release_year"
    return FeatureSpace.named(
        ["genre=A"], profiles, spark.range(4).selectExpr(*columns)
    )


@pytest.fixture
def batch(spark, space):
    rows = [(space.profiles.first().user_id, 1, 4.0, 0, 10)]
    return create_small_dataframe(spark, rows, schemas.LANDED_RATINGS)


@pytest.fixture
def adaptive_threshold(spark, request):
    spark.conf.set(ADAPTIVE_THRESHOLD_KEY, request.param)
    yield request.param
    spark.conf.unset(ADAPTIVE_THRESHOLD_KEY)


def measure_max_broadcast_rows(spark, job, batch):
    """Run the job on the batch and return the row count of its largest broadcast."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    baseline_id, max_rows = get_last_execution_id(), 0
    job.handle(batch, 0)
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        graph = store.planGraph(execution_id).makeDotFile(
            store.executionMetrics(execution_id)
        )
        for node in graph.split("<b>BroadcastExchange</b>")[1:]:
            num_rows = (
                node.split('"')[0]
                .partition("number of output rows: ")[2]
                .partition("<")[0]
            )
            max_rows = max(max_rows, int(num_rows.replace(",", "") or 0))
    return max_rows


def test_error_monitor_does_not_broadcast_profiles(spark, tmp_path, space, batch):
    job = learning.RankerErrorMonitor(
        spark, str(tmp_path), RANKER, space.profiles, space.catalogue
    )
    assert 0 < measure_max_broadcast_rows(spark, job, batch) < NUM_PROFILES
    assert job.result().collect() == [(10, 1, 0, 3.0, 3.0)]


def test_incremental_trainer_does_not_broadcast_profiles(spark, tmp_path, space, batch):
    job = learning.IncrementalRidgeTrainer(spark, str(tmp_path), space)
    large_batch = space.profiles.select("user_id").crossJoin(batch.drop("user_id"))
    assert 0 < measure_max_broadcast_rows(spark, job, large_batch) < NUM_PROFILES
    assert dict(job.result().collect())["intercept"] == 4.0


@pytest.mark.parametrize("adaptive_threshold", ["64m"], indirect=True)
def test_profiles_are_not_broadcast_with_high_adaptive_threshold(
    spark, tmp_path, space, batch, adaptive_threshold
):
    job = learning.RankerErrorMonitor(
        spark, str(tmp_path), RANKER, space.profiles, space.catalogue
    )
    assert 0 < measure_max_broadcast_rows(spark, job, batch) < NUM_PROFILES
    assert job.result().collect() == [(10, 1, 0, 3.0, 3.0)]
    assert spark.conf.get(ADAPTIVE_THRESHOLD_KEY) == adaptive_threshold


@pytest.mark.parametrize("adaptive_threshold", ["-1", "1024"], indirect=True)
def test_stricter_adaptive_threshold_is_preserved(spark, adaptive_threshold):
    with limit_broadcast_size(spark):
        assert spark.conf.get(ADAPTIVE_THRESHOLD_KEY) == adaptive_threshold
