"""Queries for service usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwave.functions.text import clean_text
from askwave.jobs import serving
from askwave.operators import corpus, fallback, reports
from askwave.operators.tfidf import compute_document_frequencies
from askwave.plans.scratch import keeps_only_result, new_scratch_path
from askwave.queries.inputs import build_corpus_index, saved_index, load_qa_pairs
from askwave.sources.tables import (
    FALLBACK_REPLIES,
    TRANSCRIPTS,
    TYPED_QUESTIONS,
    spread,
)


def daily_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily voice requests by outcome: speech recognition failure, corpus answer or fallback."""
    input_paths = TRANSCRIPTS.path(data_dir), FALLBACK_REPLIES.path(data_dir)
    return serving.report_days(
        spark,
        *input_paths,
        saved_index(spark, data_dir),
        new_scratch_path(spark, "days"),
    )


def fallback_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily calls, retries, failures and reply latency for the external fallback service."""
    return reports.fallback_calls_by_day(
        TRANSCRIPTS.load(spark, data_dir), FALLBACK_REPLIES.load(spark, data_dir)
    )


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests for each spoken question the corpus cannot answer, so editors can prioritize new content."""
    low_confidence_df = fallback.find_low_confidence_transcripts(
        TRANSCRIPTS.load(spark, data_dir), build_corpus_index(spark, data_dir)
    )
    return reports.unanswered_questions(low_confidence_df)


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary terms in typed and spoken questions."""
    train_df, _ = corpus.train_test_split(load_qa_pairs(spark, data_dir))
    vocabularies = compute_document_frequencies(
        train_df, clean_text("question")
    ), compute_document_frequencies(train_df, "answer")
    typed_questions_df = spread(TYPED_QUESTIONS.load(spark, data_dir))
    return reports.unknown_terms(
        typed_questions_df, TRANSCRIPTS.load(spark, data_dir), *vocabularies
    )


@keeps_only_result
def link_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each answer page is served for spoken questions, including pages never served."""
    return reports.link_usage(
        TRANSCRIPTS.load(spark, data_dir), build_corpus_index(spark, data_dir)
    )


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of spoken questions, for sizing an answer cache."""
    return reports.distinct_questions_by_day(TRANSCRIPTS.load(spark, data_dir))


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent spoken questions, whose answers and audio are worth precomputing."""
    return reports.frequent_questions(TRANSCRIPTS.load(spark, data_dir))
