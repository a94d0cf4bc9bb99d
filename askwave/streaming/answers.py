"""Streaming jobs that answer transcripts and resolve low-confidence matches from fallback replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from askwave.functions.messages import is_usable
from askwave.functions.scores import CONFIDENT_SCORE
from askwave.operators import fallback, responses
from askwave.plans.scratch import materialize
from askwave.plans.skew import latest_per_key
from askwave.sources.batch_log import BatchLog
from askwave.sources.index_store import load_index
from askwave.sources.keyed_table import KeyedTable
from askwave.sources.tables import FALLBACK_REPLIES, TRANSCRIPTS
from askwave.streaming.runner import (
    Pace,
    deduplicate_stream,
    start,
    create_stateful_session,
)

RESPONSE_SCHEMA = (
    "query_id bigint, status string, route string, message string, input_question string, "
    "matched_question string, answer string, link string, similarity_score double"
)
REQUEST_SCHEMA = "query_id bigint, similarity_score double, prompt string"

# Maximum delay after a question for a fallback service reply to be accepted.
REPLY_WINDOW = "10 minutes"
# Each question is replicated across this many salt buckets to spread a hot key's replies over state partitions.
REPLY_SALT_BUCKETS = 4
REPLY_ORDER_COLUMNS = ["reply_ts", "reply_id"]


def serve_transcripts(
    spark: SparkSession,
    transcripts_path: str,
    index_path: str,
    output: str,
    threshold: float = CONFIDENT_SCORE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Answer each transcript once, writing responses as JSON and prompts for low-confidence matches to a table."""
    index = load_index(spark, index_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "transcripts", spark)
        routed = fallback.route_by_confidence(
            responses.get_stored_answers(batch, index), threshold
        )
        answered = materialize(
            responses.with_error_responses(routed, batch).fillna("error", ["route"]),
            "responses",
        )
        get_response_log(spark, output).add(batch_id, answered)
        low_confidence = answered.filter(col("route") == "fallback")
        prompts = fallback.build_fallback_requests(
            low_confidence, "input_question", "similarity_score"
        )
        get_fallback_request_log(spark, output).add(batch_id, prompts)

    transcripts = TRANSCRIPTS.stream(
        create_stateful_session(spark), transcripts_path, pace.files_per_batch
    )
    return start(
        deduplicate_stream(transcripts, ["query_id"], pace), output, process_batch, pace
    )


def get_response_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/responses", RESPONSE_SCHEMA, "json")


def get_fallback_request_log(spark: SparkSession, output: str) -> BatchLog:
    return BatchLog(spark, f"{output}/requests", REQUEST_SCHEMA)


def settle_fallbacks(
    spark: SparkSession,
    transcripts_path: str,
    replies_path: str,
    index_path: str,
    output: str,
    threshold: float = CONFIDENT_SCORE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert one row per low-confidence question, using its latest reply within ``REPLY_WINDOW``.

    A question is immediately stored as timed out, then updated when the stream-stream join
    matches a reply to it, so neither stream has to wait for the other.
    """
    index = load_index(spark, index_path)
    table = get_fallback_answers_table(spark, output)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        batch = materialize(batch, "events", spark)
        batch_questions = batch.select("query_id", "ts", "text")
        low_confidence = fallback.find_low_confidence_transcripts(
            batch_questions, index, threshold
        ).select("query_id", "ts", "score")
        latest_replies = latest_per_key(
            batch.dropna(subset=["reply_id"]).drop("text"),
            ["query_id"],
            REPLY_ORDER_COLUMNS,
        )
        if table.exists():
            low_confidence = low_confidence.union(
                table.read_matching(latest_replies.select("query_id")).select(
                    *low_confidence.columns
                )
            )
        updates = low_confidence.join(
            latest_replies.drop("ts"), "query_id", "left"
        ).withColumn("similarity_score", col("score"))
        table.merge(
            updates.withColumns(fallback.reply_outcome("timed_out")).drop(
                "reply", "error"
            )
        )

    session = create_stateful_session(spark)
    questions = TRANSCRIPTS.stream(
        session, transcripts_path, pace.files_per_batch
    ).filter(is_usable(col("text")))
    replies = FALLBACK_REPLIES.stream(session, replies_path, pace.files_per_batch)
    matched_replies = _join_replies_within_window(questions, replies, pace)
    events = questions.select("query_id", "ts", "text").unionByName(
        matched_replies, allowMissingColumns=True
    )
    return start(events, output, upsert_batch, pace)


def get_fallback_answers_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/answers", key=["query_id"], order=REPLY_ORDER_COLUMNS
    )


def _join_replies_within_window(
    questions: DataFrame, replies: DataFrame, config: Pace
) -> DataFrame:
    """Join replies within ``REPLY_WINDOW`` to their question's ``query_id, ts``, regardless of arrival order."""
    question_keys = deduplicate_stream(
        questions.select("query_id", "ts"), ["query_id"], config
    )
    question_keys = question_keys.withColumn(
        "salt", explode(lit(list(range(REPLY_SALT_BUCKETS))))
    )
    unique_replies = deduplicate_stream(replies, ["reply_id"], config)
    keyed_replies = unique_replies.withColumnsRenamed(
        {"query_id": "replies_to", "ts": "reply_ts"}
    )
    keyed_replies = keyed_replies.withColumn(
        "reply_salt", pmod(F.hash("reply_id"), lit(REPLY_SALT_BUCKETS))
    )
    join_condition = (
        "query_id = replies_to AND salt = reply_salt "
        f"AND reply_ts >= ts AND reply_ts <= ts + INTERVAL {REPLY_WINDOW}"
    )
    return question_keys.join(keyed_replies, expr(join_condition)).select(
        "query_id", "ts", *REPLY_ORDER_COLUMNS, "reply", "error"
    )
