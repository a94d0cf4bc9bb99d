"""Classify questions by topic with complement naive Bayes (Rennie et al., 2003).

The rarer a term is in all other topics, the more weight it gets for a topic. This is robust to
class imbalance and some label noise. Training is one aggregation and prediction is one join,
so the model scales to any number of terms and topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    log,
    struct,
)

from askwave.functions.scores import round_score
from askwave.functions.text import clean_text, tokenize
from askwave.plans.scratch import materialize, materialize_with_metrics
from askwave.plans.skew import lookup
from askwave.sources.versions import get_current_version, new_version

SMOOTHING = 1.0


@dataclass(frozen=True)
class TopicModel:
    """``weights`` has a row per co-occurring ``term`` and ``topic``; ``commonest`` is the most frequent topic.

    Every in-vocabulary term adds the topic's ``scale`` to its score, and a term seen in that topic also
    adds its ``bonus``. ``n_pairs``, the topic's number of labelled pairs, breaks ties.
    """

    commonest: str | None
    weights: DataFrame


def fit_topics(pairs: DataFrame) -> TopicModel:
    """Fit the model on the ``question`` of every pair that has a ``topic``."""
    labelled = pairs.dropna(subset=["topic"])
    counts = (
        labelled.select("topic", explode(_distinct_terms()).alias("term"))
        .groupBy("term", "topic")
        .count()
    )
    counts = materialize(counts, "topic-counts")
    term_counts = counts.groupBy("term").agg(F.sum("count").alias("in_all"))
    term_counts, metrics = materialize_with_metrics(
        term_counts, "term-counts", mass=F.sum(col("in_all") + SMOOTHING)
    )

    topic_sizes = labelled.groupBy("topic").agg(count("*").alias("n_pairs"))
    scales = counts.groupBy("topic").agg(
        log((metrics["mass"] or 0) - F.sum("count")).alias("scale")
    )
    bonus = log(
        (col("in_all") + SMOOTHING) / (col("in_all") - col("count") + SMOOTHING)
    ).alias("bonus")
    weights = lookup(
        counts.join(term_counts, "term").select("term", "topic", bonus),
        scales.join(topic_sizes, "topic"),
        "topic",
    )
    most_frequent = topic_sizes.orderBy(desc("n_pairs"), "topic").first()
    return TopicModel(most_frequent and most_frequent.topic, weights)


def predict_topics(pairs: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``predicted_topic``: the top-scoring topic sharing a term with the question, else the most frequent topic."""
    matched = pairs.select("qa_id", explode(_distinct_terms()).alias("term")).join(
        model.weights, "term"
    )
    known_term_counts = matched.groupBy("qa_id").agg(
        count_distinct("term").alias("n_known")
    )
    candidates = matched.groupBy("qa_id", "topic", "scale", "n_pairs").agg(
        F.sum("bonus").alias("bonus")
    )
    score = round_score(col("n_known") * col("scale") + col("bonus"))
    best_topic = F.min(struct(-score, -col("n_pairs"), "topic"))["topic"].alias(
        "predicted_topic"
    )
    predictions = pairs.join(
        candidates.join(known_term_counts, "qa_id").groupBy("qa_id").agg(best_topic),
        "qa_id",
        "left",
    )
    return predictions.withColumn(
        "predicted_topic", coalesce("predicted_topic", lit(model.commonest))
    )


def topic_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_labelled`` and the ``accuracy`` on the labelled rows, from 0 to 1."""
    is_correct = (col("topic") == col("predicted_topic")).cast("double")
    return predictions.agg(
        count("topic").alias("n_labelled"), avg(is_correct).alias("accuracy")
    )


def save_topics(model: TopicModel, path: str) -> None:
    with new_version(model.weights.sparkSession, path) as version:
        version.write("weights", model.weights)
        version.facts["commonest"] = model.commonest


def load_topics(spark: SparkSession, path: str) -> TopicModel:
    version = get_current_version(spark, path)
    version.require_intact("weights")
    return TopicModel(version.facts["commonest"], version.read("weights"))


def _distinct_terms() -> Column:
    """Return each question's distinct terms, so that long and repetitive questions don't dominate."""
    return array_distinct(tokenize(clean_text("question")))


def _columns(topics: list[str]) -> list[str]:
    return [f"topic{i}" for i in range(len(topics))]
