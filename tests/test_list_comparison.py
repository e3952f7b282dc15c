"""Test the shuffle cost of ranked list evaluation."""

from matinee.operators.evaluation import evaluate_ranked_lists
from tests.costs import measure_shuffle_bytes
from tests.support import NO_BROADCAST, collect_sorted_rows, session_settings


def test_ranked_lists_are_shuffled_only_for_target_join(spark):
    columns = (
        "id div 100 AS user_id",
        "id % 100 AS movie_id",
        "int(id % 100 + 1) AS list_rank",
    )
    ranked_lists = spark.range(200_000).selectExpr(*columns)
    metrics = []
    targets = ranked_lists.filter("list_rank = 16").drop("list_rank")

    def run_evaluation():
        metrics.extend(
            collect_sorted_rows(
                evaluate_ranked_lists(targets, (10, 100), top=ranked_lists)
            )
        )

    shuffle_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, NO_BROADCAST | shuffle_settings):
        assert 0 < measure_shuffle_bytes(spark, run_evaluation) < 5 * 200_000
    assert metrics == [
        ("top", 10, 2000, 10, 0, 0, 0),
        ("top", 100, 2000, 100, 2000, 1, 1 / 16),
    ]
