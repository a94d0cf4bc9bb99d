"""Emit audio frames from a packet stream as soon as they are complete.

A stateful operator would process each recording in a single task, causing skew when one unbounded
recording dominates the stream. Instead, each micro-batch uses the batch framing operator, which
distributes a recording across the cluster. State is persisted in a table holding each recording's
last ``seq``, frame count and leftover bytes, under 2 KB per recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from askwave.functions.pcm import FRAME_BYTES, whole_frames
from askwave.operators.frames import split_into_frames, is_full
from askwave.operators.packets import build_packet_ledger
from askwave.plans.scratch import materialize
from askwave.sources.batch_log import BatchLog
from askwave.sources.keyed_table import KeyedTable
from askwave.sources.tables import AUDIO_PACKETS
from askwave.streaming.runner import Pace, start

FRAME_SCHEMA = "recording_id bigint, frame_no bigint, ts timestamp, pcm binary"


def emit_frames(
    spark: SparkSession, packets_path: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append every frame to a table once it is full.

    A recording's ``seq`` must increase across batches, but packets may be unordered within a batch.
    A packet at or below the last processed ``seq`` is dropped as a duplicate.
    """
    offsets_table = KeyedTable(spark, f"{output}/positions", key=["recording_id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        packets, ledger = (
            _resume_from_offsets(batch, offsets_table)
            if offsets_table.exists()
            else (batch, build_packet_ledger(batch))
        )
        ledger = materialize(ledger, "ledger")
        frames = materialize(split_into_frames(packets, ledger), "frames")
        # Write frames before offsets: if the job stops in between, the batch is replayed from the old offsets.
        get_frame_log(spark, output).add(batch_id, frames.filter(is_full()))
        offsets_table.merge(_compute_next_offsets(ledger, frames))

    return start(
        AUDIO_PACKETS.stream(spark, packets_path, pace.files_per_batch),
        output,
        process_batch,
        pace,
    )


def get_frame_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/frames", FRAME_SCHEMA)


def _resume_from_offsets(
    batch: DataFrame, offsets_table: KeyedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the new packets with leftover bytes prepended, and a ledger that resumes from the stored offsets."""
    stored_offsets = materialize(
        offsets_table.read_matching(batch.select("recording_id")),
        "positions",
        batch.sparkSession,
    )

    new_packets = batch.join(
        stored_offsets.select("recording_id", "last_seq"), "recording_id", "left"
    )
    new_packets = new_packets.filter(
        isnull("last_seq") | (col("seq") > col("last_seq"))
    ).drop("last_seq")
    leftovers = stored_offsets.select(
        "recording_id", col("last_seq").alias("seq"), col("leftover").alias("payload")
    )
    packets = new_packets.unionByName(leftovers, allowMissingColumns=True)

    ledger = build_packet_ledger(packets).join(
        stored_offsets.select("recording_id", "n_frames"), "recording_id", "left"
    )
    offset = col("byte_offset") + zeroifnull("n_frames") * FRAME_BYTES
    return packets, ledger.withColumn("byte_offset", offset).drop("n_frames")


def _compute_next_offsets(ledger: DataFrame, frames: DataFrame) -> DataFrame:
    end_offsets = ledger.groupBy("recording_id").agg(
        F.max("seq").alias("last_seq"),
        whole_frames(F.max(col("byte_offset") + col("n_bytes"))).alias("n_frames"),
    )
    leftovers = frames.filter(~is_full()).select(
        "recording_id", col("pcm").alias("leftover")
    )
    return end_offsets.join(leftovers, "recording_id", "left")
