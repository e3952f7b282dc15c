"""Tests for top-k selection, global row numbers, array sums and bounded collects."""

import pytest
from pyspark.sql import functions as F
from matinee.operators.ordering import with_global_row_number, top_k
from matinee.operators.partitioning import (
    collect_bounded,
    collect_array_sum,
    sum_arrays,
)
from tests.support import get_executed_plan, collect_sorted_rows, session_settings


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_limits_rows_per_group(spark, k):
    df = spark.range(5000).withColumn("group", (F.col("id") < 2).cast("int"))
    expected = [(0, 1, 2), (1, 1, 1)] + [
        (5000 - rank, 0, rank) for rank in range(k, 0, -1)
    ]
    assert collect_sorted_rows(top_k(df, k, ["group"], [F.desc("id")])) == expected


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") < 2)
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k(df, 3, ["group"], ["id"])
    )


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_global_row_number(
            spark.range(1000).repartition(3), [F.desc("id")]
        )
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered) == [(n, 999 - n) for n in range(1000)]
    assert with_global_row_number(spark.range(0), ["id"]).isEmpty()


def test_arrays_are_summed_elementwise(spark):
    df = spark.range(4).selectExpr("id < 1 AS first", "array(id, 1.0D) AS v")
    assert collect_sorted_rows(sum_arrays(df, "v", ["first"])) == [
        (False, [6, 3]),
        (True, [0, 1]),
    ]
    assert collect_array_sum(df, "v", 2).tolist() == [6, 4]
    assert collect_array_sum(df.limit(0), "v", 2).tolist() == [0, 0]


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
