"""Voice pipeline steps that call external services: speech-to-text, reply generation and text-to-speech.

Each step logs its calls under ``log_path``. Identical requests are deduplicated into a single call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    md5,
    sha2,
    when,
)

from askwave.functions.messages import (
    ANSWER_FIELDS,
    CONNECTION_MESSAGE,
    ERROR_MESSAGE,
    UNRECOGNIZED_MESSAGE,
)
from askwave.functions.wav import wav_layout
from askwave.operators.service_calls import Service, call_deduplicated
from askwave.plans.scratch import materialize
from askwave.plans.skew import lookup
from askwave.sources.files import write_files
from askwave.sources.wav_files import AUDIO_TABLE_OPTIONS, READABLE_STATUSES

SPEECH_FILE = "answer_%s.mp3"
SPOKEN_FIELDS = (*ANSWER_FIELDS, "audio_url")
NOTHING_TO_SPEAK = "No text to speak"


def transcribe(
    files: DataFrame, recognizer: Service, log_path: str, retry: bool
) -> DataFrame:
    """Transcribe ``path, content`` rows to ``path, ts, text``; ``text`` is null unless the file is a readable WAV.

    The recognizer takes the file's bytes and returns a transcript, or null for unrecognized speech. Unrecognized
    speech and failed calls are mapped to the messages that the serving layer treats as failures.
    """
    is_readable = wav_layout("content").status.isin(*READABLE_STATUSES)
    keyed = files.select(
        "path", when(is_readable, sha2("content", 256)).alias("key"), "content"
    )
    keyed = materialize(keyed, "files", options=AUDIO_TABLE_OPTIONS)
    calls = call_deduplicated(
        keyed.dropna(subset=["key"]).selectExpr("key", "content AS request"),
        recognizer,
        log_path,
        retry,
    )
    failure_message = when(
        isnotnull("error"), format_string(CONNECTION_MESSAGE, "error")
    ).otherwise(UNRECOGNIZED_MESSAGE)
    text = when(isnotnull("key"), coalesce("result", failure_message)).alias("text")
    return lookup(keyed.drop("content"), calls, "key").select("path", "ts", text)


def generate_replies(
    rows: DataFrame, prompt: Column, model: Service, log_path: str, retry: bool
) -> DataFrame:
    """Send each row's ``prompt`` to the model and add ``reply_ts, reply, error``, all null for a null prompt."""
    keyed = materialize(
        rows.withColumn("request", prompt).withColumn("key", sha2("request", 256)),
        "prompts",
    )
    calls = call_deduplicated(
        keyed.select("key", "request").dropna(), model, log_path, retry
    )
    replies = calls.withColumnsRenamed({"ts": "reply_ts", "result": "reply"})
    return lookup(keyed.drop("request"), replies, "key").drop("key")


def synthesize_speech(
    responses: DataFrame,
    engine: Service,
    log_path: str,
    retry: bool,
    output_dir: str,
    base_url: str,
) -> DataFrame:
    """Add ``audio_url, audio_md5`` to successful responses; ``output_dir`` is served to clients at ``base_url``.

    The engine takes the answer text and returns MP3 bytes. If the answer is empty or no audio is returned,
    the response is marked as an error with the reason, and its answer fields are set to null.
    """
    key = when(
        (col("status") == "success") & (col("answer") != ""), sha2("answer", 256)
    )
    keyed = materialize(responses.withColumn("key", key), "answers")

    def store_audio(results: DataFrame) -> DataFrame:
        audio_files = results.withColumns(
            {"path": format_string(SPEECH_FILE, "key"), "md5": md5("result")}
        )
        return write_files(audio_files, output_dir, content="result").withColumnRenamed(
            "md5", "result"
        )

    requests = keyed.dropna(subset=["key"]).selectExpr("key", "answer AS request")
    calls = call_deduplicated(
        requests, engine, log_path, retry, store_audio
    ).selectExpr("key", "result AS audio_md5", "error")
    has_audio = isnotnull("audio_md5")
    error_reason = when(isnull("key"), NOTHING_TO_SPEAK).otherwise(
        coalesce("error", lit("no audio"))
    )
    output_cols = {name: when(has_audio, col(name)) for name in ANSWER_FIELDS} | {
        "status": when(has_audio, "success").otherwise("error"),
        "message": when(
            ~has_audio, coalesce("message", format_string(ERROR_MESSAGE, error_reason))
        ),
        "audio_url": when(
            has_audio, concat(lit(f"{base_url}/"), format_string(SPEECH_FILE, "key"))
        ),
    }
    return (
        lookup(keyed, calls, "key")
        .withColumns(output_cols)
        .select(*responses.columns, "audio_url", "audio_md5")
    )
