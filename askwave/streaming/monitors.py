"""Windowed streaming counts, stored as one row per window.

In update mode, Spark emits only the windows that a batch changed, with their new totals. These
are upserted into the table, so a late row updates the window it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from askwave.functions.messages import TRANSCRIPT_STATUSES, transcript_status
from askwave.functions.pcm import BYTES_PER_SECOND, payload_size
from askwave.operators.packets import is_irregular
from askwave.sources.keyed_table import KeyedTable
from askwave.sources.tables import AUDIO_PACKETS, TRANSCRIPTS
from askwave.streaming.runner import (
    Pace,
    deduplicate_stream,
    start,
    create_stateful_session,
)


def monitor_packet_rates(
    spark: SparkSession, packets_path: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Count packets per sender and minute. A healthy sender has an ``audio_s`` of 60."""
    packets = AUDIO_PACKETS.stream(
        create_stateful_session(spark), packets_path, pace.files_per_batch
    )
    sizes = (
        packets.withColumn("n_bytes", payload_size())
        .drop("payload")
        .fillna("", ["sender"])
    )
    rates = (
        deduplicate_stream(sizes, ["recording_id", "seq"], pace)
        .groupBy(window("ts", "1 minute"), "sender")
        .agg(
            count("*").alias("n_packets"),
            F.sum("n_bytes").alias("n_bytes"),
            count_if(is_irregular()).alias("n_irregular"),
            (F.sum("n_bytes") / BYTES_PER_SECOND).alias("audio_s"),
        )
    )
    return _start_upsert_stream(
        rates, get_packet_rates_table(spark, output), output, pace
    )


def monitor_transcripts(
    spark: SparkSession, transcripts_path: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Count transcripts per hour and status to surface ongoing speech recognizer outages."""
    transcripts = TRANSCRIPTS.stream(
        create_stateful_session(spark), transcripts_path, pace.files_per_batch
    )
    statuses = transcripts.select(
        "query_id", "ts", transcript_status(col("text")).alias("status")
    )
    counts = (
        deduplicate_stream(statuses, ["query_id"], pace)
        .groupBy(window("ts", "1 hour"))
        .agg(
            *(
                count_if(col("status") == status).alias(f"n_{status}")
                for status in TRANSCRIPT_STATUSES
            ),
            (count_if(col("status") != "ok") / count("*")).alias("failure_share"),
        )
    )
    return _start_upsert_stream(
        counts, get_transcript_statuses_table(spark, output), output, pace
    )


def get_packet_rates_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``monitor_packet_rates``."""
    return KeyedTable(spark, f"{output}/rates", key=["window_start", "sender"])


def get_transcript_statuses_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of ``monitor_transcripts``."""
    return KeyedTable(spark, f"{output}/statuses", key=["window_start"])


def _start_upsert_stream(
    windowed_counts: DataFrame, table: KeyedTable, output: str, config: Pace
) -> StreamingQuery:
    updates = windowed_counts.select(
        col("window.start").alias("window_start"), *windowed_counts.columns[1:]
    )
    return start(
        updates, output, lambda batch, _: table.merge(batch), config, mode="update"
    )
