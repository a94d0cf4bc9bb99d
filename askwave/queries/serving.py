"""Queries that answer typed and spoken questions, with a fallback for low-confidence matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwave.jobs import services, serving
from askwave.operators import fallback, responses, transcripts
from askwave.plans.scratch import keeps_only_result, new_scratch_path
from askwave.queries.inputs import build_corpus_index, saved_index
from askwave.sources.recorded_calls import (
    recorded_language_model,
    recorded_speech_engine,
)
from askwave.sources.tables import (
    AUDIO_PACKETS,
    FALLBACK_REPLIES,
    TRANSCRIPTS,
    TYPED_QUESTIONS,
)


def classify_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transcript as usable or as a specific speech recognition failure."""
    return transcripts.classify_transcripts(TRANSCRIPTS.load(spark, data_dir)).select(
        "query_id", "status", "message"
    )


def route_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each usable transcript to the corpus or the fallback service based on match confidence."""
    answers_df = responses.get_stored_answers(
        TRANSCRIPTS.load(spark, data_dir), build_corpus_index(spark, data_dir)
    )
    return fallback.route_by_confidence(answers_df).select(
        "query_id", "route", "similarity_score"
    )


def answer_typed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each typed question, skipping blank lines and stopping at the session's exit command."""
    return serving.answer_typed_questions(
        spark,
        TYPED_QUESTIONS.path(data_dir),
        saved_index(spark, data_dir),
        new_scratch_path(spark, "answers"),
    )


def answer_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response for each transcript using only corpus answers."""
    return serving.answer_transcripts(
        spark,
        TRANSCRIPTS.path(data_dir),
        saved_index(spark, data_dir),
        new_scratch_path(spark, "responses"),
    )


def answer_voice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response for each recording through packet assembly, transcript validation, matching and fallback."""
    input_paths = (
        table.path(data_dir) for table in (AUDIO_PACKETS, TRANSCRIPTS, FALLBACK_REPLIES)
    )
    return serving.answer_voice_requests(
        spark,
        *input_paths,
        saved_index(spark, data_dir),
        new_scratch_path(spark, "responses"),
    )


def fallback_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fallback service prompt for each transcript without a confident match."""
    return serving.request_fallbacks(
        spark,
        TRANSCRIPTS.path(data_dir),
        saved_index(spark, data_dir),
        new_scratch_path(spark, "requests"),
    )


def merge_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable transcript's final answer: the corpus answer, or else the fallback reply or error."""
    input_paths = TRANSCRIPTS.path(data_dir), FALLBACK_REPLIES.path(data_dir)
    return serving.merge_final_answers(
        spark,
        *input_paths,
        saved_index(spark, data_dir),
        new_scratch_path(spark, "answers"),
    )


def response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response sent to the client for each transcript."""
    input_paths = TRANSCRIPTS.path(data_dir), FALLBACK_REPLIES.path(data_dir)
    return serving.write_responses(
        spark,
        *input_paths,
        saved_index(spark, data_dir),
        new_scratch_path(spark, "responses"),
    )


@keeps_only_result
def reuse_fallback_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched transcript, look up an earlier fallback reply to the same question to avoid a call."""
    transcripts_df = TRANSCRIPTS.load(spark, data_dir)
    unmatched_df = fallback.find_unmatched_transcripts(
        transcripts_df, build_corpus_index(spark, data_dir)
    )
    return fallback.find_reusable_replies(
        unmatched_df, transcripts_df, FALLBACK_REPLIES.load(spark, data_dir)
    )


def generate_fallback_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded language model reply or error for each low-confidence question with no reply yet."""
    input_paths = (
        TRANSCRIPTS.path(data_dir),
        FALLBACK_REPLIES.path(data_dir),
        saved_index(spark, data_dir),
    )
    model = recorded_language_model(spark, data_dir)
    return services.generate_fallback_replies(
        spark, *input_paths, new_scratch_path(spark, "replies"), model
    ).drop("ts")


def speak_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's response with its answer's audio file, using recorded text-to-speech calls."""
    input_paths = (
        TRANSCRIPTS.path(data_dir),
        FALLBACK_REPLIES.path(data_dir),
        saved_index(spark, data_dir),
    )
    engine = recorded_speech_engine(spark, data_dir)
    return services.speak_answers(
        spark, *input_paths, new_scratch_path(spark, "speech"), engine
    )
