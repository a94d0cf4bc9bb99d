"""Messages exchanged between the speech recognizer, the answer service and clients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

# Service messages, in Vietnamese. On failure the recognizer returns an error message in place of
# the transcript; the two markers distinguish these errors from questions.
UNRECOGNIZED_MARKER = "Không thể nhận diện"
CONNECTION_MARKER = "Lỗi khi kết nối"
UNRECOGNIZED_MESSAGE = "Không thể nhận diện được nội dung audio"
CONNECTION_MESSAGE = "Lỗi khi kết nối đến dịch vụ: %s"
NO_AUDIO_MESSAGE = "Không thu được âm thanh"
ERROR_MESSAGE = "Đã xảy ra lỗi: %s"
FALLBACK_PROMPT = "Câu hỏi: %s\nVui lòng cung cấp câu trả lời ngắn gọn bằng tiếng Việt."

# Fields that follow the status in a successful response.
ANSWER_FIELDS = (
    "input_question",
    "matched_question",
    "answer",
    "link",
    "similarity_score",
)

TRANSCRIPT_STATUSES = ("ok", "no_audio", "empty", "unrecognized", "service_error")


def transcript_status(text: Column) -> Column:
    """Return one of ``TRANSCRIPT_STATUSES``. Marker matching is sensitive to case and Unicode normalization."""
    return (
        when(text.isNull(), "no_audio")
        .when(text == "", "empty")
        .when(text.contains(UNRECOGNIZED_MARKER), "unrecognized")
        .when(text.contains(CONNECTION_MARKER), "service_error")
        .otherwise("ok")
    )


def is_usable(text: Column) -> Column:
    return transcript_status(text) == "ok"


def failure_message(text: Column) -> Column:
    """Return the client-facing error message for an unusable transcript, or null for a usable one."""
    return when(~is_usable(text), coalesce(text, lit(NO_AUDIO_MESSAGE)))


def fallback_prompt(question: Column | str, template: str = FALLBACK_PROMPT) -> Column:
    """Build the fallback prompt by substituting the question for the template's ``%s``."""
    return format_string(template, question)


def response_json(
    fields: Sequence[str] = ANSWER_FIELDS, keys: Sequence[str] = ()
) -> Column:
    """Serialize a response as a JSON line: ``keys``, the status, then ``fields`` on success or else ``message``."""
    json_options = {"ignoreNullFields": "false"}
    success_json = to_json(struct(*keys, "status", *fields), json_options)
    error_json = to_json(struct(*keys, "status", "message"), json_options)
    return when(col("status") == "success", success_json).otherwise(error_json)
