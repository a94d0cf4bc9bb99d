"""Task sizing and concurrent execution of independent Spark actions."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def compute_task_count(
    spark: SparkSession, n_items: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the number of tasks to use for ``n_items`` work items.

    All cores are used once each can get ``min_per_task`` items, and no task gets more than ``max_per_task``.
    """
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_items / min_per_task)
    )
    return max(1, target_parallelism, math.ceil(n_items / max_per_task))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
