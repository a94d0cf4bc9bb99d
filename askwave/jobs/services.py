"""Jobs that call external services: the speech recognizer, the language model and the text-to-speech engine.

Services are described in ``askwave.operators.service_calls``. Each job logs its calls under
``<output>/calls``, so a rerun resumes where it left off. A failed call never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from askwave.functions.messages import (
    ANSWER_FIELDS,
    ERROR_MESSAGE,
    fallback_prompt,
    is_usable,
    response_json,
)
from askwave.functions.scores import CONFIDENT_SCORE
from askwave.operators import fallback, matching, responses, voice
from askwave.operators.service_calls import Service
from askwave.plans.scratch import clears_scratch, materialize
from askwave.session import get_shuffle_cleanup_session
from askwave.sources.files import read_files
from askwave.sources.index_store import load_index
from askwave.sources.tables import FALLBACK_REPLIES, TRANSCRIPTS
from askwave.sources.versions import new_version, publish
from askwave.sources.wav_files import create_audio_session


@clears_scratch
def transcribe_wav_files(
    spark: SparkSession, wav_folder: str, output: str, recognizer: Service
) -> DataFrame:
    """Transcribe every readable WAV file and write ``path, ts, text``. A rerun retries failed calls."""
    transcripts = voice.transcribe(
        read_files(create_audio_session(spark), wav_folder),
        recognizer,
        f"{output}/calls",
        retry=True,
    )
    return publish(transcripts.dropna(subset=["text"]), output, "transcripts")


@clears_scratch
def generate_fallback_replies(
    spark: SparkSession,
    transcripts_path: str,
    replies_path: str,
    index_path: str,
    output: str,
    language_model: Service,
    threshold: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Generate a reply for each low-confidence match without one, and write it with the input replies' schema.

    A rerun retries failed calls. Each new ``reply_id`` is ``-query_id - 1``, so the IDs are
    deterministic and do not collide with those assigned by the service.
    """
    answered_ids = (
        FALLBACK_REPLIES.read(spark, replies_path)
        .dropna(subset=["reply"])
        .select("query_id")
        .distinct()
    )
    transcripts = TRANSCRIPTS.read(
        get_shuffle_cleanup_session(spark), transcripts_path
    ).join(answered_ids, "query_id", "left_anti")
    unmatched = fallback.find_unmatched_transcripts(
        transcripts, load_index(spark, index_path), threshold
    )
    pending = unmatched.select("query_id", "text")
    replies = voice.generate_replies(
        pending, fallback_prompt("text"), language_model, f"{output}/calls", retry=True
    )
    reply_records = replies.selectExpr(
        "~query_id AS reply_id", "query_id", "reply_ts AS ts", "reply", "error"
    )
    return publish(reply_records, output, "replies", spark)


@clears_scratch
def speak_answers(
    spark: SparkSession,
    transcripts_path: str,
    replies_path: str,
    index_path: str,
    output: str,
    speech_engine: Service,
    base_url: str = "speech",
) -> DataFrame:
    """Synthesize speech for every served answer, and write the responses with their ``audio_url``.

    Each distinct answer is synthesized once into ``<output>/speech``, which clients access at ``base_url``.
    If synthesis fails, the response becomes an error. A rerun retries failed calls.
    """
    transcripts = TRANSCRIPTS.read(spark, transcripts_path)
    replies = FALLBACK_REPLIES.read(spark, replies_path)
    answers = responses.resolve_final_answers(
        transcripts, replies, load_index(spark, index_path)
    )
    text_responses = responses.with_error_responses(answers, transcripts).select(
        "query_id", "status", "message", *ANSWER_FIELDS
    )
    audio_responses = voice.synthesize_speech(
        text_responses,
        speech_engine,
        f"{output}/calls",
        True,
        f"{output}/speech",
        base_url,
    )
    return _publish_responses(audio_responses, output, "query_id")


@clears_scratch
def answer_wav_files(
    spark: SparkSession,
    wav_folder: str,
    index_path: str,
    output: str,
    recognizer: Service,
    language_model: Service,
    speech_engine: Service,
    threshold: float = CONFIDENT_SCORE,
    base_url: str = "speech",
) -> DataFrame:
    """Answer a directory of recorded questions: transcribe, match, generate fallback replies and synthesize speech.

    Writes one response per file, to the ``responses`` table and as a line under ``json``. A rerun skips
    all logged calls, including failed ones.
    """
    index = load_index(spark, index_path)
    calls_path = f"{output}/calls"
    files = read_files(create_audio_session(spark), wav_folder)
    transcripts = voice.transcribe(
        files, recognizer, f"{calls_path}/recognizer", retry=False
    )
    transcripts = materialize(transcripts.drop("ts"), "heard")
    usable = is_usable(col("text"))

    routed = fallback.route_by_confidence(
        matching.answer_questions(transcripts.filter(usable), index), threshold
    )
    prompt = when(col("route") == "fallback", fallback_prompt("text"))
    answers = fallback.resolve_fallback_rows(
        voice.generate_replies(
            routed, prompt, language_model, f"{calls_path}/model", retry=False
        )
    )

    error_message = coalesce("text", lit(ERROR_MESSAGE % "unreadable file")).alias(
        "message"
    )
    failed = transcripts.filter(~usable).select(
        "path", lit("error").alias("status"), error_message
    )
    succeeded = answers.select("path", lit("success").alias("status"), *ANSWER_FIELDS)
    text_responses = failed.unionByName(succeeded, allowMissingColumns=True)
    audio_responses = voice.synthesize_speech(
        text_responses,
        speech_engine,
        f"{calls_path}/speech",
        False,
        f"{output}/speech",
        base_url,
    )
    return _publish_responses(audio_responses, output, "path")


def _publish_responses(
    audio_responses: DataFrame, output: str, key_col: str
) -> DataFrame:
    with new_version(audio_responses.sparkSession, output) as version:
        saved_responses = version.write("responses", audio_responses)
        saved_responses.select(
            response_json(voice.SPOKEN_FIELDS, keys=[key_col])
        ).write.text(version.path("json"))
    return saved_responses
