"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    tasks: Sequence[Callable[[], Any]],
    max_workers: int | None = None,
) -> list[Any]:
    """Run the tasks in a thread pool and return their results in input order.

    Each task inherits the caller's context variables, job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers or max(len(tasks), 1)) as pool:
        targets = map(inheritable_thread_target(spark), tasks)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
