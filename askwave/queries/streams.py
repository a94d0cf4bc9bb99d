"""Queries that read a table as a stream, process all available data and return the sink's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from askwave.plans.scratch import new_scratch_path
from askwave.queries.inputs import saved_index
from askwave.sources.tables import (
    AUDIO_PACKETS,
    FALLBACK_REPLIES,
    QA_EDITS,
    QA_PAIRS,
    TRANSCRIPTS,
    TYPED_QUESTIONS,
)
from askwave.streaming import answers, corpus, frames, monitors, recordings, typed


def stream_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a packet stream into audio frames and return them with their PCM checksums."""
    output_path = new_scratch_path(spark, "frames")
    frames.emit_frames(
        spark, AUDIO_PACKETS.path(data_dir), output_path
    ).awaitTermination()
    return (
        frames.get_frame_log(spark, output_path)
        .read()
        .withColumn("pcm_md5", md5("pcm"))
        .drop("pcm")
    )


def stream_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a packet stream into recordings, closing each when full, on sender timeout or at end of stream."""
    output_path = new_scratch_path(spark, "recordings")
    recordings.record_stream(
        spark, AUDIO_PACKETS.path(data_dir), output_path
    ).awaitTermination()
    recordings.close_open_recordings(spark, output_path)
    recordings_df = recordings.read_exported_recordings(spark, output_path)
    return recordings_df.select(
        "recording_id", "n_packets", "n_frames", "complete", "pcm_md5"
    )


def stream_recording_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports logged for open recordings on every tenth frame and on irregularly sized packets."""
    output_path = new_scratch_path(spark, "recordings")
    recordings.record_stream(
        spark, AUDIO_PACKETS.path(data_dir), output_path
    ).awaitTermination()
    recordings.close_open_recordings(spark, output_path)
    return recordings.get_recording_report_log(spark, output_path).read()


def stream_typed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a stream of typed questions up to each session's exit command."""
    output_path = new_scratch_path(spark, "answers")
    index_path = saved_index(spark, data_dir)
    typed.answer_typed_stream(
        spark, TYPED_QUESTIONS.path(data_dir), index_path, output_path
    ).awaitTermination()
    return typed.read_typed_answers(spark, output_path)


def stream_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each streamed transcript: error, corpus answer or fallback."""
    output_path = new_scratch_path(spark, "responses")
    index_path = saved_index(spark, data_dir)
    answers.serve_transcripts(
        spark, TRANSCRIPTS.path(data_dir), index_path, output_path
    ).awaitTermination()
    return (
        answers.get_response_log(spark, output_path)
        .read()
        .drop("status", "input_question")
    )


def stream_fallback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each low-confidence question to the fallback result received within ten minutes, if any."""
    output_path = new_scratch_path(spark, "fallbacks")
    input_paths = (TRANSCRIPTS.path(data_dir), FALLBACK_REPLIES.path(data_dir))
    answers.settle_fallbacks(
        spark, *input_paths, saved_index(spark, data_dir), output_path
    ).awaitTermination()
    fallback_answers_df = answers.get_fallback_answers_table(spark, output_path).read()
    return fallback_answers_df.select(
        "query_id", "route", "reply_id", "answer", "similarity_score"
    )


def stream_packet_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's packets per minute with the real-time audio rate."""
    output_path = new_scratch_path(spark, "rates")
    monitors.monitor_packet_rates(
        spark, AUDIO_PACKETS.path(data_dir), output_path
    ).awaitTermination()
    return monitors.get_packet_rates_table(spark, output_path).read()


def stream_transcript_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speech recognition failures per hour."""
    output_path = new_scratch_path(spark, "statuses")
    monitors.monitor_transcripts(
        spark, TRANSCRIPTS.path(data_dir), output_path
    ).awaitTermination()
    return monitors.get_transcript_statuses_table(spark, output_path).read()


def stream_corpus_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of edits to the corpus and return the cleaned, complete QA pairs."""
    output_path = new_scratch_path(spark, "corpus")
    corpus.follow_corpus_edits(
        spark, QA_PAIRS.path(data_dir), QA_EDITS.path(data_dir), output_path
    ).awaitTermination()
    return corpus.read_current_corpus(spark, output_path).select(
        "qa_id", "question_processed", "answer", "link", "edit_id"
    )
