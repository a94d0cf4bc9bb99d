"""Service usage reports by day, question, term and answer page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from askwave.functions.messages import is_usable
from askwave.functions.scores import is_confident
from askwave.functions.text import clean_text, tokenize
from askwave.functions.times import seconds_between, utc_day
from askwave.operators import responses
from askwave.operators.fallback import merge_replies, route_by_confidence
from askwave.operators.index import Index
from askwave.operators.matching import find_confident_matches
from askwave.operators.transcripts import filter_usable_transcripts
from askwave.plans.scratch import materialize, materialize_with_metrics
from askwave.plans.skew import with_row_index

FINAL_ROUTES = ("corpus", "replied", "failed", "pending")

# 2 ** 14 registers give distinct counts a standard error below 1% in 16 KB.
SKETCH_BITS = 14


def daily_outcomes(
    transcripts: DataFrame, replies: DataFrame, index: Index
) -> DataFrame:
    """Count spoken requests by outcome per UTC day, with their mean match score before any fallback reply."""
    answers = responses.get_stored_answers(transcripts, index)
    return (
        responses.with_error_responses(
            merge_replies(route_by_confidence(answers), replies), transcripts
        )
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            count("*").alias("n_requests"),
            count_if(col("status") == "error").alias("n_unusable"),
            *(
                count_if(col("route") == route).alias(f"n_{route}")
                for route in FINAL_ROUTES
            ),
            avg("match_score").alias("avg_score"),
        )
    )


def fallback_calls_by_day(transcripts: DataFrame, replies: DataFrame) -> DataFrame:
    """Aggregate fallback service calls, failures and latency by the UTC day the question was asked.

    The median is exact. It is computed from a distributed row index over each day's latencies, because
    an exact percentile aggregate would collect a whole day in a single task.
    """
    call_stats = (
        replies.select(
            "reply_id",
            "query_id",
            when(isnotnull("reply"), col("ts")).alias("replied_at"),
        )
        .distinct()
        .groupBy("query_id")
        .agg(
            count("*").alias("n_calls"),
            count_if(isnull("replied_at")).alias("n_failed_calls"),
            F.min("replied_at").alias("replied_at"),
        )
    )
    latency = when(
        isnotnull("replied_at"), greatest(seconds_between("ts", "replied_at"), lit(0.0))
    )
    queries = (
        transcripts.groupBy("query_id")
        .agg(F.min("ts").alias("ts"))
        .join(call_stats, "query_id")
    )
    queries = materialize(
        queries.withColumns({"day": utc_day("ts"), "wait": latency}), "calls"
    )
    daily_stats = queries.groupBy("day").agg(
        count("*").alias("n_queries"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_failed_calls").alias("n_failed_calls"),
        count("wait").alias("n_answered"),
        F.max("wait").alias("max_wait_s"),
    )
    daily_stats = materialize(daily_stats, "days")
    ranked = with_row_index(
        queries.select("day", "wait", "query_id").dropna(),
        ["day"],
        ["wait", "query_id"],
        "place",
    )
    medians = (
        ranked.join(daily_stats, "day")
        .filter(F.abs(2 * col("place") + 1 - col("n_answered")) <= 1)
        .groupBy("day")
        .agg(avg("wait").alias("median_wait_s"))
    )
    return daily_stats.join(medians, "day", "left").select(
        *daily_stats.columns[:-1], "median_wait_s", "max_wait_s"
    )


def unanswered_questions(low_confidence_transcripts: DataFrame) -> DataFrame:
    """Count low-confidence transcripts per cleaned question and report the nearest stored question."""
    return (
        low_confidence_transcripts.withColumn("question_processed", clean_text("text"))
        .filter(col("question_processed") != "")
        .groupBy("question_processed")
        .agg(
            count("*").alias("n_asked"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(when(col("score") > 0, col("qa_id"))).alias("nearest_qa_id"),
            F.max("score").alias("best_score"),
        )
    )


def unknown_terms(
    typed_lines: DataFrame,
    transcripts: DataFrame,
    vocabulary: DataFrame,
    answer_vocabulary: DataFrame,
) -> DataFrame:
    """Return the query terms missing from the question vocabulary, with their usage counts."""
    questions = typed_lines.select("text", lit(True).alias("is_typed")).union(
        filter_usable_transcripts(transcripts).select("text", lit(False))
    )
    # Explode each question's terms with and without duplicates, so one aggregation gives both counts.
    term_lists = posexplode(array("terms", array_distinct("terms"))).alias(
        "is_distinct", "listed"
    )
    is_distinct = col("is_distinct") == 1
    return (
        questions.select("is_typed", tokenize(clean_text("text")).alias("terms"))
        .select("is_typed", term_lists)
        .select("is_typed", "is_distinct", explode("listed").alias("term"))
        .groupBy("term")
        .agg(
            count_if(is_distinct & col("is_typed")).alias("n_typed"),
            count_if(is_distinct & ~col("is_typed")).alias("n_spoken"),
            count_if(~is_distinct).alias("n_occurrences"),
        )
        .join(vocabulary.select("term", lit(True).alias("is_known")), "term", "left")
        .filter(isnull("is_known"))
        .join(
            answer_vocabulary.select("term", lit(True).alias("in_answers")),
            "term",
            "left",
        )
        .fillna(False, ["in_answers"])
        .drop("is_known")
    )


def link_usage(transcripts: DataFrame, index: Index) -> DataFrame:
    """Return each stored link's Q&A pair count, serve count, mean score and last served timestamp."""
    served = (
        find_confident_matches(filter_usable_transcripts(transcripts), index)
        .filter(is_confident("score"))
        .groupBy("qa_id")
        .agg(
            count("*").alias("n_served"),
            F.sum("score").alias("score"),
            F.max("ts").alias("ts"),
        )
    )
    return (
        index.rows.select("qa_id", "link")
        .join(served, "qa_id", "left")
        .groupBy("link")
        .agg(
            count("*").alias("n_pairs"),
            zeroifnull(F.sum("n_served")).alias("n_served"),
            (F.sum("score") / F.sum("n_served")).alias("avg_score"),
            F.max("ts").alias("last_served"),
        )
    )


def distinct_questions_by_day(transcripts: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct spoken questions.

    Each day is reduced to one HyperLogLog sketch; the running total merges sketches, not questions.
    """
    hashed = (
        _get_spoken_questions(transcripts)
        .select("query_id", utc_day("ts").alias("day"), "question_hash")
        .distinct()
    )
    daily_sketches = hashed.groupBy("day").agg(
        count("*").alias("n_questions"),
        hll_sketch_agg("question_hash", SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "day",
        "n_questions",
        hll_sketch_estimate("sketch").alias("distinct_today"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )


def frequent_questions(transcripts: DataFrame, min_support: float = 0.003) -> DataFrame:
    """Return ``question_processed, n_asked`` for spoken questions with a share of at least ``min_support``.

    A frequent-items summary with ``3 / min_support`` counters selects the candidates. Only their texts
    are shuffled and counted, which avoids shuffling the long tail of one-off questions.
    """
    questions = _get_spoken_questions(transcripts)
    hashes = questions.select("query_id", "question_hash").distinct().drop("query_id")
    hashes, metrics = materialize_with_metrics(hashes, "question-hashes", n=count("*"))
    candidates = hashes.stat.freqItems(["question_hash"], min_support / 3).first()[0]
    return (
        questions.filter(col("question_hash").isin(candidates))
        .groupBy("question_processed")
        .agg(count_distinct("query_id").alias("n_asked"))
        .filter(col("n_asked") >= min_support * metrics["n"])
    )


def _get_spoken_questions(transcripts: DataFrame) -> DataFrame:
    """Return usable transcripts with non-empty cleaned text, including duplicates."""
    cleaned = transcripts.filter(is_usable(col("text"))).withColumn(
        "question_processed", clean_text("text")
    )
    non_empty = cleaned.filter(col("question_processed") != "")
    return non_empty.withColumn("question_hash", xxhash64("question_processed"))
