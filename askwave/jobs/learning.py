"""Jobs that train a model, save it, and run inference with the reloaded model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askwave.functions.scores import CONFIDENT_SCORE
from askwave.models import confidence, dense, themes, topics
from askwave.operators import corpus, evaluation, fallback
from askwave.operators.index import Index
from askwave.plans.scratch import clears_scratch, materialize
from askwave.sources.index_store import load_index
from askwave.sources.tables import QA_PAIRS, TRANSCRIPTS, spread
from askwave.sources.versions import new_version

log = logging.getLogger(__name__)


def learn_match_confidence(
    spark: SparkSession, pairs_path: str, index_path: str, model_path: str
) -> DataFrame:
    """Fit a score calibration model on the held-out pairs and return them with their predicted confidence."""
    index = load_index(spark, index_path)
    labeled_matches = evaluation.judge_matches(
        _load_test_split(spark, pairs_path, index), index
    )
    labeled_matches = materialize(
        labeled_matches.select("qa_id", "score", "is_correct"), "judged"
    )
    confidence.save_confidence(
        spark, confidence.fit_confidence(labeled_matches), model_path
    )
    return confidence.with_confidence(
        labeled_matches, confidence.load_confidence(spark, model_path)
    )


@clears_scratch
def learn_topics(
    spark: SparkSession, pairs_path: str, model_path: str, output: str
) -> DataFrame:
    """Fit a topic classifier on the training split; write ``predictions`` and the held-out ``accuracy``."""
    pairs = corpus.with_split(
        corpus.drop_incomplete(spread(QA_PAIRS.read(spark, pairs_path)))
    )
    topics.save_topics(
        topics.fit_topics(pairs.filter(col("split") == "train")), model_path
    )
    predictions = topics.predict_topics(pairs, topics.load_topics(spark, model_path))
    with new_version(spark, output) as version:
        predictions = version.write(
            "predictions",
            predictions.select("qa_id", "split", "topic", "predicted_topic"),
        )
        accuracy = version.write(
            "accuracy",
            topics.topic_accuracy(predictions.filter(col("split") == "test")),
        )
    log.info(
        "topic accuracy on %(n_labelled)d held-out pairs: %(accuracy)s",
        accuracy.first().asDict(),
    )
    return predictions


@clears_scratch
def find_unanswered_themes(
    spark: SparkSession,
    transcripts_path: str,
    index_path: str,
    output: str,
    n_clusters: int = themes.N_CLUSTERS,
    threshold: float = CONFIDENT_SCORE,
) -> DataFrame:
    """Cluster the questions without a confident match; write the ``members`` and ``clusters`` tables."""
    transcripts = TRANSCRIPTS.read(spark, transcripts_path)
    unmatched = fallback.find_unmatched_transcripts(
        transcripts, load_index(spark, index_path), threshold
    )
    clustering = themes.find_themes(unmatched, n_clusters)
    with new_version(spark, output) as version:
        version.write("clusters", clustering.summary())
        return version.write("members", clustering.members)


def learn_dense_index(
    spark: SparkSession, pairs_path: str, index_path: str, model_path: str
) -> DataFrame:
    """Fit and save a dense vector index, and return its evaluated matches for the held-out pairs."""
    index = load_index(spark, index_path)
    dense.save_dense_index(dense.fit_dense_index(index), index, model_path)
    dense_index = dense.load_dense_index(spark, model_path)
    matches = dense.find_dense_matches(
        _load_test_split(spark, pairs_path, index), "question", index, dense_index
    )
    return evaluation.with_verdicts(matches, index).select(
        "qa_id", "matched_qa_id", "score", "is_correct"
    )


def _load_test_split(spark: SparkSession, pairs_path: str, index: Index) -> DataFrame:
    _, test_pairs = corpus.train_test_split(
        QA_PAIRS.read(spark, pairs_path), index.settings.test_share, index.settings.seed
    )
    return test_pairs
