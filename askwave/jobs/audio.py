"""Jobs that convert landed packets into frames, recordings and WAV files, and load WAV files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askwave.functions.pcm import RECORDING_SECONDS, recording_bytes
from askwave.operators import packets
from askwave.operators.frames import frame_packets
from askwave.operators.recordings import assemble_recordings, measure_recordings
from askwave.operators.transcripts import find_pending_transcriptions
from askwave.plans.parallel import run_concurrently
from askwave.plans.scratch import clears_scratch, materialize
from askwave.sources.tables import AUDIO_PACKETS, TRANSCRIPTS, WAV_FILES
from askwave.sources.versions import new_version, publish
from askwave.sources.wav_files import (
    AUDIO_TABLE_OPTIONS,
    READABLE_STATUSES,
    create_audio_session,
    decode_wav,
    read_wav,
    write_wav,
)


@clears_scratch
def record_wav_files(
    spark: SparkSession,
    packets_path: str,
    output: str,
    seconds: float = RECORDING_SECONDS,
) -> DataFrame:
    """Write one WAV file per recording of length ``seconds``, complete or partial, to ``<output>/wav``.

    Also writes the ``recordings``, ``progress`` and ``irregular_packets`` tables, and returns ``recordings``.
    """
    packets_df = AUDIO_PACKETS.read(spark, packets_path)
    full_bytes = recording_bytes(seconds)
    ledger = materialize(packets.build_packet_ledger(packets_df), "ledger")

    def write_wav_files() -> DataFrame:
        return write_wav(
            assemble_recordings(
                packets_df, measure_recordings(ledger, seconds), seconds
            ),
            f"{output}/wav",
        )

    with new_version(spark, output) as version:
        recordings, _, _ = run_concurrently(
            spark,
            lambda: version.write("recordings", write_wav_files()),
            lambda: version.write(
                "progress",
                packets.compute_recording_progress(ledger, full_bytes=full_bytes),
            ),
            lambda: version.write(
                "irregular_packets",
                packets.irregular_packets(ledger, full_bytes=full_bytes),
            ),
        )
    return recordings


@clears_scratch
def store_frames(spark: SparkSession, packets_path: str, output: str) -> DataFrame:
    """Split the packets into frames and write them with their PCM data."""
    return publish(
        frame_packets(AUDIO_PACKETS.read(spark, packets_path)), output, "frames"
    )


@clears_scratch
def store_recordings(
    spark: SparkSession,
    packets_path: str,
    output: str,
    seconds: float = RECORDING_SECONDS,
) -> DataFrame:
    """Assemble the packets into recordings and write them with their PCM data."""
    recordings = assemble_recordings(
        AUDIO_PACKETS.read(spark, packets_path), seconds=seconds
    )
    with new_version(spark, output) as version:
        return version.write("recordings", recordings, options=AUDIO_TABLE_OPTIONS)


@clears_scratch
def import_wav_files(spark: SparkSession, wav_folder: str, output: str) -> DataFrame:
    """Ingest each WAV file's audio and format. Unreadable files go to the ``readable=false`` partition."""
    files = read_wav(spark, wav_folder).withColumn(
        "readable", col("status").isin(*READABLE_STATUSES)
    )
    with new_version(spark, output) as version:
        return version.write("audio", files, ["readable"], AUDIO_TABLE_OPTIONS)


@clears_scratch
def list_pending_transcriptions(
    spark: SparkSession, wav_table_path: str, transcripts_path: str, output: str
) -> DataFrame:
    """Write the list of stored recordings that still need to be transcribed."""
    files = decode_wav(WAV_FILES.read(create_audio_session(spark), wav_table_path))
    pending = find_pending_transcriptions(
        files, TRANSCRIPTS.read(spark, transcripts_path)
    )
    return publish(
        pending.select("path", "recording_id", "reason", "n_attempts", "duration_s"),
        output,
        "pending",
    )
