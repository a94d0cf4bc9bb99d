"""Calling an outside service for every row of a table, without repeating finished calls.

A service turns a table of ``key, request`` into ``key, result, error``. It is either live, through a
client that the caller supplies, or a table of recorded calls, which lets a job be replayed offline.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askwave.plans.scratch import materialize_with_metrics, new_scratch_path
from askwave.plans.skew import latest_per_key
from askwave.sources.batch_log import BatchLog
from askwave.sources.versions import new_version

CALL_LOG_SCHEMA = "key string, ts timestamp, result string, error string"
NOT_RECORDED = "not recorded"


@dataclass(frozen=True)
class LiveService:
    """A service behind the caller's own client.

    Each thread calls ``connect`` once to get the function that makes one call. That is the place to read
    credentials, open a session and set time limits. ``n_tasks`` tasks, by default one per core, each keep
    ``calls_per_task`` calls open, and results are saved when each has made ``calls_per_save``.
    """

    connect: Callable[[], Callable[[Any], Any]]
    n_tasks: int | None = None
    calls_per_task: int = 8
    calls_per_save: int = 2_000

    def answers(
        self, requests: DataFrame, n_requests: int, result_type: str
    ) -> Iterator[DataFrame]:
        n_tasks = self.n_tasks or requests.sparkSession.sparkContext.defaultParallelism
        for wave in _split_into_batches(
            requests, math.ceil(n_requests / (n_tasks * self.calls_per_save))
        ):
            yield _execute_calls(
                wave.repartition(n_tasks, "key"),
                self.connect,
                self.calls_per_task,
                result_type,
            )


@dataclass(frozen=True)
class RecordedService:
    """Calls ``result_id, request, result, error``, where ``request`` is ``describe`` of what was sent.

    A request gets the first call recorded for it, and fails if there is none.
    """

    calls: DataFrame
    describe: Callable[[str], Column] = col

    def answers(
        self, requests: DataFrame, n_requests: int, result_type: str
    ) -> Iterator[DataFrame]:
        first = self.calls.groupBy("request").agg(
            min_by(struct("result", "error"), "result_id").alias("call")
        )
        found = requests.select("key", self.describe("request").alias("request")).join(
            first, "request", "left"
        )
        error = when(isnull("call"), NOT_RECORDED).otherwise(col("call.error"))
        yield found.select(
            "key",
            col("call.result").cast(result_type).alias("result"),
            error.alias("error"),
        )


Service = LiveService | RecordedService


def call_deduplicated(
    requests: DataFrame,
    service: Service,
    log_path: str,
    retry: bool = True,
    to_text: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Call the service for each ``key, request`` and return every key's latest ``ts, result, error``.

    Equal keys share one call. A call has failed if it brought an error and no result. Stored calls are
    not made again, except for the failed ones if ``retry`` is set; after a stop or a lost executor, only
    the calls since the last save are repeated. Give ``to_text`` for a service whose ``result`` is binary:
    it stores that elsewhere and puts a text in its place.
    """
    log = BatchLog(requests.sparkSession, log_path, CALL_LOG_SCHEMA)
    settled = log.read().where(isnull("error")) if retry else log.read()
    pending = requests.dropDuplicates(["key"]).join(settled, "key", "left_anti")
    pending, seen = materialize_with_metrics(pending, "pending-calls", n=count("*"))
    outcome = {"ts": current_timestamp(), "error": when(isnull("result"), col("error"))}
    if seen["n"]:
        for results in service.answers(
            pending, seen["n"], "binary" if to_text else "string"
        ):
            log.add(
                log.next_number(),
                (to_text(results) if to_text else results).withColumns(outcome),
            )
    return latest_per_key(log.read(), ["key"], [isnull("error"), "ts"])


def _split_into_batches(pending: DataFrame, n_waves: int) -> Iterator[DataFrame]:
    """The pending calls in parts, laid out so that reading one part doesn't scan the others."""
    numbered = pending.withColumn("wave", pmod(xxhash64("key"), lit(n_waves))).hint(
        "rebalance", "wave"
    )
    with new_version(
        pending.sparkSession, new_scratch_path(pending.sparkSession, "waves")
    ) as version:
        stored = version.write("calls", numbered, ["wave"])
    return (stored.where(col("wave") == wave) for wave in range(n_waves))


def _execute_calls(
    requests: DataFrame, connect: Callable, n_threads: int, result_type: str
) -> DataFrame:
    columns = StructType.fromDDL(f"key string, result {result_type}, error string")
    schema = to_arrow_schema(columns)

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = threading.local()

        def attempt(key: pa.Scalar, request: pa.Scalar) -> dict:
            if not hasattr(client, "call"):
                client.call = connect()
            try:
                return {"key": key.as_py(), "result": client.call(request.as_py())}
            except Exception as error:
                return {"key": key.as_py(), "error": str(error) or type(error).__name__}

        with ThreadPoolExecutor(n_threads) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(attempt, batch["key"], batch["request"])), schema
                )

    return requests.mapInArrow(call_all, columns)
