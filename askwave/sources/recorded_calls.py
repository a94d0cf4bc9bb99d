"""Replay the speech recognition, language model and text-to-speech services from tables of recorded calls."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, md5

from askwave.operators.service_calls import RecordedService
from askwave.sources.tables import MODEL_RESULTS, RECOGNIZER_RESULTS, SPEECH_RESULTS


def load_recorded_recognizer(
    spark: SparkSession, data_dir: str, language: str = "vi-VN"
) -> RecordedService:
    """Load the recorded speech recognizer, whose calls are keyed by the MD5 hash of the file content."""
    calls = RECOGNIZER_RESULTS.load(spark, data_dir).filter(col("language") == language)
    return RecordedService(
        calls.withColumnsRenamed({"file_md5": "request", "text": "result"}), md5
    )


def recorded_language_model(spark: SparkSession, data_dir: str) -> RecordedService:
    calls = MODEL_RESULTS.load(spark, data_dir)
    return RecordedService(
        calls.withColumnsRenamed({"prompt": "request", "reply": "result"})
    )


def recorded_speech_engine(
    spark: SparkSession, data_dir: str, language: str = "vi"
) -> RecordedService:
    calls = SPEECH_RESULTS.load(spark, data_dir).filter(col("language") == language)
    return RecordedService(
        calls.withColumnsRenamed({"text": "request", "audio": "result"})
    )
