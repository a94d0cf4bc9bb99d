"""Shared streaming utilities: trigger configuration, state store settings and micro-batch handling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askwave.plans.scratch import scratch_scope
from askwave.session import clone_session

# Store state in RocksDB so its size is bounded by disk rather than executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and watermark settings for a stream.

    Without an ``interval`` such as ``"10 seconds"``, the stream processes all available data and stops.
    Without ``lateness``, there is no watermark, so deduplication keys are retained indefinitely. Set
    a duration such as ``"3 days"`` to drop older rows and bound the state size.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    lateness: str | None = None


def create_stateful_session(spark: SparkSession) -> SparkSession:
    return clone_session(spark, STATE_SETTINGS)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], config: Pace
) -> DataFrame:
    """Deduplicate across batches, keeping the first occurrence. Duplicates have equal ``keys`` and ``ts``."""
    keys = list(keys)

    # Streaming deduplication has no map-side aggregation. Deduplicate each Arrow batch before the
    # shuffle so that a heavily duplicated row doesn't overload a single task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.Table.from_batches([batch.select(keys)]).append_column(
                "row", [np.arange(len(batch))]
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if config.lateness:
        locally_deduplicated = locally_deduplicated.withWatermark("ts", config.lateness)
    return locally_deduplicated.dropDuplicates([*keys, "ts"])


def start(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, int], None],
    config: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``handler`` on every micro-batch, checkpointing under ``output``.

    After a restart, the last batch may be replayed with the same batch ID, so ``handler`` must be
    idempotent.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return writer.foreachBatch(process_with_cleanup).trigger(**trigger).start()
