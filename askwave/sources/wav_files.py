"""Read and write directories of WAV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, md5, octet_length, substring

from askwave.functions.wav import wav_file, wav_layout
from askwave.session import clone_session
from askwave.sources.files import read_files, write_files

FILE_NAME_TEMPLATE = "audio_%d.wav"
READABLE_STATUSES = ("ok", "truncated")

# Parquet options for tables with a whole recording per row. Readers load thousands of rows from a
# row group at a time, so row groups are limited to a few dozen megabytes of audio.
AUDIO_TABLE_OPTIONS = {
    "parquet.block.row.count.limit": "128",
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary#pcm": "false",
}
# Spark's default batch sizes assume small rows. A Python worker holds several copies of each batch
# and is slow to release the memory.
AUDIO_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "32",
}


def create_audio_session(spark: SparkSession) -> SparkSession:
    """Clone the session with small Parquet and Arrow batch sizes for rows that hold whole files."""
    return clone_session(spark, AUDIO_BATCH_SETTINGS)


def read_wav(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder``, regardless of its name, and decode it with ``decode_wav``."""
    return decode_wav(read_files(create_audio_session(spark), folder))


def decode_wav(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``status, channels, sample_rate, bits, n_samples, duration_s, pcm``.

    An unreadable file never fails the job: ``status`` gives the reason and the other decoded columns are null.
    """
    layout = col("layout")
    return files.withColumn("layout", wav_layout("content")).select(
        *(name for name in files.columns if name != "content"),
        *(
            layout[name].alias(name)
            for name in ("status", "channels", "sample_rate", "bits", "n_samples")
        ),
        (layout.n_samples / layout.sample_rate).alias("duration_s"),
        substring("content", layout.data_start + 1, layout.data_bytes).alias("pcm"),
    )


def write_wav(recordings: DataFrame, folder: str) -> DataFrame:
    """Replace ``pcm`` with ``file_name, file_bytes, file_md5``; evaluating the result writes the WAV files."""
    files = recordings.withColumn("content", wav_file("pcm")).drop("pcm")
    metadata_cols = {
        "file_name": format_string(FILE_NAME_TEMPLATE, "recording_id"),
        "file_bytes": octet_length("content").cast("bigint"),
        "file_md5": md5("content"),
    }
    return write_files(files.withColumns(metadata_cols), folder, name="file_name")
