"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. It also gives the planner accurate size
statistics, so a join broadcasts it only if it is actually below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from askwave.session import get_shuffle_cleanup_session
from askwave.sources.storage import OwnedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to the named table and returns a DataFrame that reads it back.
TableWriter = Callable[[str, DataFrame], DataFrame]

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    return f"{_scope.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Streaming jobs need this after each micro-batch."""
    scope_dir = OwnedDirectory(spark, new_scratch_path(spark, "scope"))
    token = _scope.set(scope_dir.qualified())
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def clears_scratch[Job: Callable[..., Any]](job: Job) -> Job:
    """Decorate a job to delete its scratch tables when it finishes.

    The job must take the session as its first argument, and its result must not depend on those tables.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Any:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(
    rows: DataFrame,
    label: str,
    read_session: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``rows`` once into a scratch table and read it back, using ``read_session`` if given."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def in_scratch(name: str, rows: DataFrame) -> DataFrame:
    """Write a scratch table. This is the ``TableWriter`` for tables that are not part of a stored result."""
    return materialize(rows, name)


def in_tidy(name: str, rows: DataFrame) -> DataFrame:
    """Like ``in_scratch``, but downstream jobs clean up their shuffle files on completion."""
    return materialize(rows, name, get_shuffle_cleanup_session(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame,
    label: str,
    write_table: TableWriter = in_scratch,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return write_table(label, observed), observation.get


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` as a scratch table and delete its intermediate tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keeps_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``compute`` to clean up shuffle files eagerly and retain only its materialized result.

    ``compute`` must read its input through the session passed as its first argument.
    """

    @wraps(compute)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        return materialize_result(
            spark,
            "result",
            lambda: compute(get_shuffle_cleanup_session(spark), *args, **kwargs),
        )

    return wrapper


def _get_run_folder(spark: SparkSession) -> str:
    root = get_shared_folder(spark)
    with _run_folders_lock:
        if root not in _run_folders:
            run_dir = OwnedDirectory(spark, f"{root}/askwave-{uuid.uuid4().hex}")
            run_dir.remove_at_exit()
            _run_folders[root] = run_dir.qualified()
    return _run_folders[root]
