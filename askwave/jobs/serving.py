"""Question-answering jobs that run against a saved index without refitting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askwave.functions.messages import ANSWER_FIELDS, response_json
from askwave.functions.pcm import RECORDING_SECONDS
from askwave.functions.scores import CONFIDENT_SCORE
from askwave.operators import fallback, matching, reports, responses
from askwave.operators.packets import build_packet_ledger
from askwave.operators.recordings import assemble_recordings, measure_recordings
from askwave.operators.transcripts import get_lines_before_exit
from askwave.plans.parallel import run_concurrently
from askwave.plans.scratch import clears_scratch
from askwave.session import get_shuffle_cleanup_session
from askwave.sources.index_store import load_index
from askwave.sources.keyed_table import KeyedTable
from askwave.sources.tables import (
    AUDIO_PACKETS,
    FALLBACK_REPLIES,
    TRANSCRIPTS,
    TYPED_QUESTIONS,
)
from askwave.sources.versions import new_version, publish
from askwave.sources.wav_files import write_wav


@clears_scratch
def answer_typed_questions(
    spark: SparkSession, typed_path: str, index_path: str, output: str
) -> DataFrame:
    """Answer each line typed before its session's exit and score its similarity to the matched question."""
    index = load_index(spark, index_path)
    lines = get_lines_before_exit(TYPED_QUESTIONS.read(spark, typed_path)).select(
        "query_id", "text"
    )
    answers = matching.rescore(
        matching.answer_questions(lines, index).drop("text"), index
    )
    return publish(
        answers.select("query_id", "qa_id", *ANSWER_FIELDS), output, "answers"
    )


@clears_scratch
def answer_transcripts(
    spark: SparkSession, transcripts_path: str, index_path: str, output: str
) -> DataFrame:
    """Answer transcripts using only stored answers. Speech recognition failures produce error responses."""
    transcripts = TRANSCRIPTS.read(get_shuffle_cleanup_session(spark), transcripts_path)
    answers = responses.get_stored_answers(transcripts, load_index(spark, index_path))
    responses_df = responses.with_error_responses(answers, transcripts)
    return publish(
        responses_df.select("query_id", "status", "message", *ANSWER_FIELDS),
        output,
        "responses",
        spark,
    )


@clears_scratch
def answer_voice_requests(
    spark: SparkSession,
    packets_path: str,
    transcripts_path: str,
    replies_path: str,
    index_path: str,
    output: str,
    threshold: float = CONFIDENT_SCORE,
    seconds: float = RECORDING_SECONDS,
) -> DataFrame:
    """Process voice requests end to end, producing one response per recording.

    Writes the recordings to ``<output>/wav``. The ``responses``, their ``json`` serialization and the
    fallback ``prompts`` for low-confidence matches are published as a single version.
    """
    index = load_index(spark, index_path)
    transcripts = TRANSCRIPTS.read(spark, transcripts_path)
    replies = FALLBACK_REPLIES.read(spark, replies_path)
    packets = AUDIO_PACKETS.read(spark, packets_path)
    extents = measure_recordings(build_packet_ledger(packets), seconds)
    columns = ["recording_id", "n_frames", "status", "message", *ANSWER_FIELDS]

    def write_recordings() -> None:
        version.write(
            "recordings",
            write_wav(assemble_recordings(packets, extents, seconds), f"{output}/wav"),
        )

    def write_voice_responses() -> DataFrame:
        recordings = extents.rows.select("recording_id", "n_frames", "complete")
        responses_df = responses.build_recording_responses(
            recordings, transcripts, replies, index, threshold
        )
        responses_df = version.write(
            "responses",
            responses_df.select(*columns, "query_id", "route", "match_score"),
        )
        low_confidence = responses_df.filter(col("route") != "corpus")
        version.write(
            "prompts",
            fallback.build_fallback_requests(
                low_confidence, "input_question", "match_score"
            ),
        )
        resolved = responses_df.filter(col("status") != "pending")
        resolved.select(response_json(keys=["recording_id"])).write.text(
            version.path("json")
        )
        return responses_df.select(*columns)

    with new_version(spark, output) as version:
        return run_concurrently(spark, write_recordings, write_voice_responses)[1]


@clears_scratch
def request_fallbacks(
    spark: SparkSession,
    transcripts_path: str,
    index_path: str,
    output: str,
    threshold: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Write a prompt for the external fallback service for each transcript without a confident match."""
    transcripts = TRANSCRIPTS.read(get_shuffle_cleanup_session(spark), transcripts_path)
    low_confidence = fallback.find_low_confidence_transcripts(
        transcripts, load_index(spark, index_path), threshold
    )
    return publish(
        fallback.build_fallback_requests(low_confidence), output, "requests", spark
    )


@clears_scratch
def merge_final_answers(
    spark: SparkSession,
    transcripts_path: str,
    replies_path: str,
    index_path: str,
    table_path: str,
    threshold: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Upsert the final answer for each valid transcript into the target table and return the table.

    Rerunning after new replies arrive updates the pending and failed rows. A previously merged reply
    is retained even if it is missing from a later run's input.
    """
    transcripts = TRANSCRIPTS.read(spark, transcripts_path)
    replies = FALLBACK_REPLIES.read(spark, replies_path)
    answers = responses.resolve_final_answers(
        transcripts, replies, load_index(spark, index_path), threshold
    )
    columns = ["query_id", "route", *ANSWER_FIELDS]
    order_cols = ["reply_ts", "reply_id"]
    table = KeyedTable(spark, table_path, key=["query_id"], order=order_cols)
    table.merge(answers.select(*columns, "ts", *order_cols))
    return table.read().select(*columns)


@clears_scratch
def write_responses(
    spark: SparkSession,
    transcripts_path: str,
    replies_path: str,
    index_path: str,
    output: str,
    threshold: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Write each transcript's response to the ``responses`` table and as JSON Lines under ``json``."""
    cleanup_spark = get_shuffle_cleanup_session(spark)
    transcripts = TRANSCRIPTS.read(cleanup_spark, transcripts_path)
    replies = FALLBACK_REPLIES.read(cleanup_spark, replies_path)
    answers = responses.resolve_final_answers(
        transcripts, replies, load_index(spark, index_path), threshold
    )
    responses_df = responses.with_error_responses(answers, transcripts)
    rendered = responses_df.select(
        "query_id", "status", response_json().alias("response")
    )
    with new_version(spark, output) as version:
        rendered = version.write("responses", rendered)
        rendered.select("response").write.text(version.path("json"))
    return rendered


@clears_scratch
def report_days(
    spark: SparkSession,
    transcripts_path: str,
    replies_path: str,
    index_path: str,
    table_path: str,
) -> DataFrame:
    """Upsert daily request counts by outcome. Only the days present in the input are overwritten."""
    cleanup_spark = get_shuffle_cleanup_session(spark)
    transcripts = TRANSCRIPTS.read(cleanup_spark, transcripts_path)
    replies = FALLBACK_REPLIES.read(cleanup_spark, replies_path)
    table = KeyedTable(spark, table_path, key=["day"])
    table.merge(
        reports.daily_outcomes(transcripts, replies, load_index(spark, index_path))
    )
    return table.read()
