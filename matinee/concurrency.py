"""Run independent job steps concurrently so that small steps do not leave cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], max_workers: int = 3
) -> list:
    """Run the steps in a thread pool and return their results in order.

    If a step fails, its error is raised after all steps have finished. Each step inherits the
    caller's job group, so it can be cancelled, and the caller's scratch scope.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
