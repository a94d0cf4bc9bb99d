"""Build client responses for transcripts and recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from askwave.functions.messages import NO_AUDIO_MESSAGE, failure_message, is_usable
from askwave.functions.scores import CONFIDENT_SCORE
from askwave.operators.fallback import merge_replies, route_by_confidence
from askwave.operators.index import Index
from askwave.operators.matching import answer_questions
from askwave.operators.transcripts import (
    deduplicate_transcripts,
    latest_per_recording,
    filter_usable_transcripts,
)
from askwave.plans.scratch import materialize


def get_stored_answers(transcripts: DataFrame, index: Index) -> DataFrame:
    """Match each usable transcript to its best stored answer, regardless of confidence."""
    return answer_questions(filter_usable_transcripts(transcripts), index)


def resolve_final_answers(
    transcripts: DataFrame,
    replies: DataFrame,
    index: Index,
    threshold: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Return each usable transcript with its stored answer if confident, otherwise the fallback result."""
    return merge_replies(
        route_by_confidence(get_stored_answers(transcripts, index), threshold), replies
    )


def with_error_responses(answers: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Set ``status`` to success on answers and add an error row with a ``message`` per unusable transcript."""
    text = col("text")
    failed = deduplicate_transcripts(transcripts.filter(~is_usable(text)))
    failed = failed.withColumns(
        {"status": lit("error"), "message": failure_message(text)}
    )
    return answers.withColumn("status", lit("success")).unionByName(
        failed, allowMissingColumns=True
    )


def build_recording_responses(
    recordings: DataFrame,
    transcripts: DataFrame,
    replies: DataFrame,
    index: Index,
    threshold: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Build one response per ``recording_id, n_frames, complete`` row from its latest transcript.

    An incomplete recording is an error regardless of its transcripts. A complete recording that hasn't
    been transcribed yet is pending.
    """
    latest = latest_per_recording(transcripts).join(
        recordings.filter("complete"), "recording_id", "left_semi"
    )
    latest = materialize(latest, "heard")
    responses = with_error_responses(
        resolve_final_answers(latest, replies, index, threshold), latest
    )
    is_incomplete = ~col("complete")
    return recordings.join(responses, "recording_id", "left").withColumns(
        {
            "status": when(is_incomplete, "error").otherwise(
                coalesce("status", lit("pending"))
            ),
            "message": when(is_incomplete, NO_AUDIO_MESSAGE).otherwise(col("message")),
        }
    )
