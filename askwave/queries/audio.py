"""Queries on audio packets, frames, recordings and stored WAV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from askwave.jobs import audio
from askwave.operators import frames, packets, recordings
from askwave.plans.scratch import new_scratch_path
from askwave.sources.tables import AUDIO_PACKETS, TRANSCRIPTS, WAV_FILES


def frame_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the full frames of each recording, with an MD5 checksum in place of the PCM data."""
    stored = audio.store_frames(
        spark, AUDIO_PACKETS.path(data_dir), new_scratch_path(spark, "frames")
    )
    return stored.withColumn("pcm_md5", md5("pcm")).drop("pcm")


def decode_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each frame into 1,024 signed 16-bit samples."""
    return frames.decode_frames(AUDIO_PACKETS.load(spark, data_dir))


def assemble_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the assembled recordings (about ten seconds each), with a completeness flag."""
    stored = audio.store_recordings(
        spark, AUDIO_PACKETS.path(data_dir), new_scratch_path(spark, "recordings")
    )
    return stored.withColumn("pcm_md5", md5("pcm")).drop("n_irregular", "pcm")


def record_wav_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a WAV file for each recording and return the file metadata."""
    written_files = audio.record_wav_files(
        spark, AUDIO_PACKETS.path(data_dir), new_scratch_path(spark, "recordings")
    )
    return written_files.select(
        "recording_id",
        "file_name",
        "n_frames",
        "complete",
        "n_irregular",
        "file_bytes",
        "file_md5",
    )


def recording_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's elapsed time at every tenth frame."""
    return packets.compute_recording_progress(_load_ledger(spark, data_dir))


def irregular_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumed packets whose size differs from the expected 2,048 bytes, with their senders."""
    return packets.irregular_packets(_load_ledger(spark, data_dir))


def packet_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than one second between consecutive packets of a recording."""
    return packets.find_packet_stalls(_load_ledger(spark, data_dir))


def approx_packet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of packet inter-arrival time per sender."""
    return packets.compute_gap_quantiles(_load_ledger(spark, data_dir))


def sender_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count irregular packets, incomplete recordings and multi-sender recordings per microphone."""
    return packets.summarize_sender_health(AUDIO_PACKETS.load(spark, data_dir))


def recording_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loudness, peak level and clipping per recording to detect dead or overdriven microphones."""
    return recordings.compute_recording_levels(
        recordings.assemble_recordings(AUDIO_PACKETS.load(spark, data_dir))
    )


def recognition_by_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speech recognition failure rate per loudness band."""
    assembled = recordings.assemble_recordings(AUDIO_PACKETS.load(spark, data_dir))
    return recordings.recognition_by_loudness(
        assembled, TRANSCRIPTS.load(spark, data_dir)
    )


def pending_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored recordings that still need to be transcribed."""
    return audio.list_pending_transcriptions(
        spark,
        WAV_FILES.path(data_dir),
        TRANSCRIPTS.path(data_dir),
        new_scratch_path(spark, "pending"),
    )


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return packets.build_packet_ledger(AUDIO_PACKETS.load(spark, data_dir))
