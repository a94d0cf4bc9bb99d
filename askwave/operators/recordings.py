"""Assemble packets into recordings of about ten seconds and measure their audio levels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    substring,
    zeroifnull,
)

from askwave.functions.messages import transcript_status
from askwave.functions.pcm import (
    FRAME_BYTES,
    RECORDING_SECONDS,
    audio_levels,
    level_band,
    recording_bytes,
)
from askwave.operators.frames import concat_ordered_payloads
from askwave.operators.packets import build_packet_ledger, compute_recording_stats
from askwave.operators.transcripts import latest_per_recording
from askwave.plans.scratch import materialize_with_metrics

# Recordings larger than this multiple of the target size are trimmed before the shuffle,
# unless they account for less than ``1 / MAX_TRIMMED_RECORDINGS`` of the total bytes.
OVERLONG_FACTOR = 3
MAX_TRIMMED_RECORDINGS = 2_000_000


@dataclass(frozen=True)
class RecordingStats:
    """The materialized output of ``compute_recording_stats`` and the total bytes sent across all recordings."""

    rows: DataFrame
    sent_bytes: int


def measure_recordings(
    ledger: DataFrame, seconds: float = RECORDING_SECONDS
) -> RecordingStats:
    stats = compute_recording_stats(ledger, recording_bytes(seconds))
    rows, metrics = materialize_with_metrics(
        stats, "extents", sent_bytes=zeroifnull(F.sum("sent_bytes"))
    )
    return RecordingStats(rows, metrics["sent_bytes"])


def assemble_recordings(
    packets: DataFrame,
    stats: RecordingStats | None = None,
    seconds: float = RECORDING_SECONDS,
) -> DataFrame:
    """Return one row per recording with its ``compute_recording_stats`` counts and its complete frames as ``pcm``.

    Payloads are shuffled once, after a map-side filter drops the ignored packets of oversized recordings.
    There are at most ``MAX_TRIMMED_RECORDINGS`` such recordings, so the list is small enough to broadcast.
    """
    stats = stats or measure_recordings(build_packet_ledger(packets), seconds)
    trim_threshold = max(
        OVERLONG_FACTOR * recording_bytes(seconds),
        stats.sent_bytes // MAX_TRIMMED_RECORDINGS,
    )
    oversized = broadcast(
        stats.rows.filter(col("sent_bytes") > trim_threshold).select(
            "recording_id", "last_seq"
        )
    )
    return (
        packets.join(oversized, "recording_id", "left")
        .filter(isnull("last_seq") | (col("seq") <= col("last_seq")))
        .groupBy("recording_id")
        .agg(concat_ordered_payloads().alias("audio"))
        .join(
            stats.rows.drop("last_seq", "sent_bytes").hint("shuffle_hash"),
            "recording_id",
        )
        .withColumn(
            "pcm",
            substring("audio", lit(1), (col("n_frames") * FRAME_BYTES).cast("int")),
        )
        .drop("audio")
    )


def compute_recording_levels(recordings: DataFrame) -> DataFrame:
    """Return ``recording_id, n_samples, peak, rms, n_clipped`` for recordings with at least one frame."""
    levels = recordings.filter(col("n_frames") > 0).select(
        "recording_id", audio_levels("pcm").alias("levels")
    )
    return levels.select("recording_id", "levels.*")


def recognition_by_loudness(recordings: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Compute the unrecognized rate per loudness band, over complete recordings with status ``ok`` or ``unrecognized``."""
    status = transcript_status(col("text")).alias("status")
    latest_statuses = latest_per_recording(transcripts).select("recording_id", status)
    return (
        compute_recording_levels(recordings.filter("complete"))
        .join(
            latest_statuses.filter(col("status").isin("ok", "unrecognized")),
            "recording_id",
        )
        .groupBy(level_band("rms").alias("band_db"))
        .agg(
            count("*").alias("n_recordings"),
            count_if(col("status") == "unrecognized").alias("n_unrecognized"),
        )
        .withColumn("unrecognized_share", col("n_unrecognized") / col("n_recordings"))
    )
