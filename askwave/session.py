"""SparkSession helpers with defaults tuned for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Capturing the Python call site of every expression costs more than planning small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job compiles more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is keyed by class loader and class name. Sharing one loader across sessions and
    # omitting the stage ID from the name lets iterative jobs and micro-batches reuse compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    name: str = "askwave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with the caller's configuration, overridden by ``settings``.

    Iterative and streaming jobs need their own settings. Applying them to a clone avoids affecting
    the caller's session and any other jobs running in it.
    """
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_settings.get(key) != value:
            # Static configs can't be set at runtime, and already apply to all sessions.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Return a session that deletes shuffle files when a job ends instead of waiting for garbage collection.

    Each session has its own Python workers and compiled classes, so it is reused until the caller's settings change.
    """
    settings = spark.conf.getAll
    return (
        spark
        if SHUFFLE_CLEANUP_SETTINGS.items() <= settings.items()
        else _cached_shuffle_cleanup_session(spark, frozenset(settings.items()))
    )


@lru_cache(maxsize=8)
def _cached_shuffle_cleanup_session(
    spark: SparkSession, _settings: frozenset[tuple[str, str]]
) -> SparkSession:
    return clone_session(spark, SHUFFLE_CLEANUP_SETTINGS)
