"""Queries that train a model and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwave.jobs import learning
from askwave.plans.scratch import new_scratch_path
from askwave.queries.inputs import saved_index
from askwave.sources.tables import QA_PAIRS, TRANSCRIPTS


def learn_match_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate match scores and return each held-out match with its probability of being correct."""
    return learning.learn_match_confidence(
        spark,
        QA_PAIRS.path(data_dir),
        saved_index(spark, data_dir),
        new_scratch_path(spark, "model"),
    )


def learn_question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the editors' labels and predict a topic for each complete QA pair."""
    return learning.learn_topics(
        spark,
        QA_PAIRS.path(data_dir),
        new_scratch_path(spark, "model"),
        new_scratch_path(spark, "topics"),
    )


def cluster_unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cluster to each spoken question that the corpus cannot answer."""
    return learning.find_unanswered_themes(
        spark,
        TRANSCRIPTS.path(data_dir),
        saved_index(spark, data_dir),
        new_scratch_path(spark, "themes"),
    )


def learn_dense_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match held-out questions using learned 256-dimensional embeddings, evaluated as for term matching."""
    return learning.learn_dense_index(
        spark,
        QA_PAIRS.path(data_dir),
        saved_index(spark, data_dir),
        new_scratch_path(spark, "model"),
    )
