"""Deduplicate, classify and filter incoming spoken and typed questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lower,
    max_by,
    struct,
    when,
    zeroifnull,
)

from askwave.functions.messages import failure_message, is_usable, transcript_status
from askwave.functions.text import strip_space
from askwave.plans.scratch import materialize
from askwave.plans.skew import latest_per_key, lookup

# The command that ends an interactive session (case-insensitive).
EXIT_WORD = "exit"


def deduplicate_transcripts(transcripts: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one transcript per ``query_id``."""
    return transcripts.dropDuplicates(["query_id"])


def classify_transcripts(transcripts: DataFrame) -> DataFrame:
    """Deduplicate transcripts and add a ``status``, plus a client-facing ``message`` if the status is not ok."""
    text = col("text")
    status_columns = {
        "status": transcript_status(text),
        "message": failure_message(text),
    }
    return deduplicate_transcripts(transcripts).withColumns(status_columns)


def filter_usable_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return the deduplicated transcripts that contain a question."""
    return deduplicate_transcripts(transcripts.filter(is_usable(col("text"))))


def latest_per_recording(transcripts: DataFrame) -> DataFrame:
    """Return the latest transcription attempt for each recording."""
    return latest_per_key(
        transcripts.dropna(subset=["recording_id"]),
        ["recording_id"],
        ["ts", "query_id"],
    )


def find_pending_transcriptions(
    audio_files: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Return non-empty audio files with no transcription attempt, or whose latest attempt hit a service error.

    Adds ``reason`` (new or retry) and ``n_attempts``. Any other outcome is final.
    """
    attempts = (
        deduplicate_transcripts(transcripts.dropna(subset=["recording_id"]))
        .groupBy("recording_id")
        .agg(
            count("*").alias("n_attempts"),
            max_by(transcript_status(col("text")), struct("ts", "query_id")).alias(
                "outcome"
            ),
        )
    )
    reason = when(isnull("outcome"), "new").when(
        col("outcome") == "service_error", "retry"
    )
    return (
        lookup(audio_files.filter(col("n_samples") > 0), attempts, "recording_id")
        .withColumns({"reason": reason, "n_attempts": zeroifnull("n_attempts")})
        .dropna(subset=["reason"])
        .drop("outcome")
    )


def drop_blank_lines(typed_lines: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from ``text`` and drop blank lines."""
    return typed_lines.withColumn("text", strip_space("text")).filter(col("text") != "")


def get_lines_before_exit(typed_lines: DataFrame) -> DataFrame:
    """Return the non-blank lines typed before their session's first exit command.

    The first exit is aggregated per session and joined back, which avoids sorting long sessions.
    A line with a null ``session_id`` is treated as its own session.
    """
    lines = drop_blank_lines(typed_lines)
    return filter_before_exits(lines, materialize(find_first_exits(lines), "exits"))


def line_sort_key() -> Column:
    """Return the sort key for lines within a session."""
    return struct("ts", "query_id")


def find_first_exits(lines: DataFrame) -> DataFrame:
    """Return ``session_id, exit``, the sort key of each session's first exit command. Expects trimmed lines."""
    exits = lines.filter(lower("text") == EXIT_WORD).dropna(subset=["session_id"])
    return exits.groupBy("session_id").agg(F.min(line_sort_key()).alias("exit"))


def filter_before_exits(lines: DataFrame, exits: DataFrame) -> DataFrame:
    """Drop exit commands and any lines after their session's first exit. Expects trimmed lines."""
    questions = lines.filter(lower("text") != EXIT_WORD).join(
        exits, "session_id", "left"
    )
    return questions.filter(isnull("exit") | (line_sort_key() < col("exit"))).drop(
        "exit"
    )
