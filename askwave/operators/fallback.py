"""Route low-confidence matches to the external answer service and merge its replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from askwave.functions.messages import FALLBACK_PROMPT, fallback_prompt
from askwave.functions.scores import CONFIDENT_SCORE, is_confident
from askwave.functions.text import clean_text, text_key
from askwave.functions.times import seconds_between
from askwave.operators.index import Index
from askwave.operators.matching import find_best_matches, find_confident_matches
from askwave.operators.transcripts import filter_usable_transcripts
from askwave.plans.skew import latest_per_key, lookup, with_running_aggregates


def find_low_confidence_transcripts(
    transcripts: DataFrame, index: Index, threshold: float = CONFIDENT_SCORE
) -> DataFrame:
    """Return the usable transcripts that have no confident match, with their best match's ``qa_id, score``."""
    return find_best_matches(filter_usable_transcripts(transcripts), index).filter(
        ~is_confident("score", threshold)
    )


def find_unmatched_transcripts(
    transcripts: DataFrame, index: Index, threshold: float = CONFIDENT_SCORE
) -> DataFrame:
    """Return the rows of ``find_low_confidence_transcripts`` without ``qa_id, score``, which is much cheaper."""
    matched = find_confident_matches(
        filter_usable_transcripts(transcripts), index, threshold
    )
    return matched.filter(~is_confident("score", threshold)).drop("qa_id", "score")


def build_fallback_requests(
    fallback_queries: DataFrame,
    text_col: str = "text",
    score_col: str = "score",
    template: str = FALLBACK_PROMPT,
) -> DataFrame:
    """Build ``query_id, similarity_score, prompt`` requests for the external service."""
    prompt = fallback_prompt(text_col, template).alias("prompt")
    return fallback_queries.select(
        "query_id", col(score_col).alias("similarity_score"), prompt
    )


def route_by_confidence(
    answers: DataFrame, threshold: float = CONFIDENT_SCORE
) -> DataFrame:
    """Add ``route`` (corpus or fallback) and ``match_score``, a copy of the score that replies never overwrite.

    The stored question, answer and link are withheld for low-confidence matches.
    """
    confident = is_confident("similarity_score", threshold)
    return answers.withColumns(
        {
            "route": when(confident, "corpus").otherwise("fallback"),
            "match_score": col("similarity_score"),
            "matched_question": when(confident, col("matched_question")).otherwise(
                col("input_question")
            ),
            "answer": when(confident, col("answer")),
            "link": when(confident, col("link")).otherwise(""),
        }
    )


def reply_outcome(unanswered_route: str) -> dict[str, Column]:
    """Return ``route, answer, similarity_score`` expressions for a fallback query joined to its selected reply.

    A reply does not come from the corpus, so it resets the score to 0. An error keeps the score, and
    so does a query without any result, which is routed to ``unanswered_route``.
    """
    has_reply = isnotnull("reply")
    return {
        "route": when(has_reply, "replied")
        .when(isnotnull("reply_ts"), "failed")
        .otherwise(unanswered_route),
        "answer": coalesce("reply", "error"),
        "similarity_score": when(has_reply, 0.0).otherwise(col("similarity_score")),
    }


def merge_replies(routed: DataFrame, replies: DataFrame) -> DataFrame:
    """Resolve each fallback row with its latest result, setting its route to replied, failed or pending."""
    latest_replies = latest_per_key(
        replies, ["query_id"], ["ts", "reply_id"]
    ).withColumnRenamed("ts", "reply_ts")
    return resolve_fallback_rows(routed.join(latest_replies, "query_id", "left"))


def resolve_fallback_rows(routed: DataFrame) -> DataFrame:
    """Apply ``reply_outcome`` to the fallback rows, then drop the ``reply`` and ``error`` columns."""
    is_fallback = col("route") == "fallback"
    resolved_cols = {
        name: when(is_fallback, value).otherwise(col(name))
        for name, value in reply_outcome("pending").items()
    }
    return routed.withColumns(resolved_cols).drop("reply", "error")


def find_reusable_replies(
    fallback_queries: DataFrame, transcripts: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return ``query_id, reply_id, reply, age_s`` for the latest prior reply to another query with the same text.

    Queries and replies are unioned into one timeline per cleaned text instead of being joined,
    which would be quadratic for a popular question. The first pass finds the reply preceding each
    row. If that reply belongs to the same query, the second pass supplies the last reply before
    that query's run of consecutive replies.
    """
    cleaned = clean_text("text")
    query_keys = (
        filter_usable_transcripts(transcripts)
        .filter(cleaned != "")
        .select("query_id", text_key(cleaned).alias("key"))
    )
    valid_replies = replies.filter(col("reply") != "").dropDuplicates(["reply_id"])
    timeline = fallback_queries.select(
        "query_id", "ts", text_key(cleaned).alias("key")
    ).unionByName(
        lookup(
            valid_replies.select("query_id", "ts", "reply_id"),
            query_keys,
            "query_id",
            "inner",
        ),
        allowMissingColumns=True,
    )

    # A query's null reply_id sorts it before replies with the same timestamp.
    order_cols = ["ts", "reply_id", "query_id"]
    is_reply = isnotnull("reply_id")
    current_reply = when(is_reply, struct("reply_id", "query_id", "ts"))
    timeline = with_running_aggregates(
        timeline, ["key"], order_cols, lasts={"previous": current_reply}
    )
    other_query_reply = when(
        col("previous.query_id") != col("query_id"), col("previous")
    )
    timeline = with_running_aggregates(
        timeline,
        ["key"],
        order_cols,
        lasts={"before_run": when(is_reply, other_query_reply)},
    )

    reusable_reply = coalesce(other_query_reply, "before_run")
    matches = timeline.filter(~is_reply).select(
        "query_id",
        reusable_reply["reply_id"].alias("reply_id"),
        seconds_between(reusable_reply["ts"], "ts").alias("age_s"),
    )
    return lookup(
        matches, valid_replies.select("reply_id", "reply"), "reply_id"
    ).select("query_id", "reply_id", "reply", "age_s")
