"""A weakly supervised document quality classifier (data programming; Ratner et al., 2016).

Overlapping heuristic labelling functions vote on each document or abstain. Expectation-maximisation
estimates their accuracies from their agreement, which turns the votes into a probability that the
document is good. These weak labels train a logistic regression on hashed words and word shapes. That
model makes the final decision, including for documents where the functions abstain or conflict.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    exp,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from askwave.llm.columns import select_keyed_texts, uniform, exclude_documents
from askwave.llm.text_arrays import (
    SPARSE_COLUMNS,
    SparseRows,
    map_texts,
    materialize_in_small_batches,
    reduce_by_group,
    to_sparse_columns,
    to_sparse_rows,
    sum_partials_by_index,
)
from askwave.llm.text_signals import SIGNALS, extract_hashed_features, measure
from askwave.plans.scratch import materialize
from askwave.sources.tables import spread

# The (good, bad) SQL predicates on the signals for each labelling function. It abstains if neither holds.
LABELLING_FUNCTIONS = {
    "plain_words": (
        "plain_share >= 0.9 AND stutter_share < 0.1",
        "n_words >= 10 AND plain_share < 0.6",
    ),
    "capitals": ("false", "shouted_share > 0.3"),
    "symbols": ("false", "symbol_share > 0.25"),
    "letters": ("false", "letterless_share > 0.3"),
    "sentences": (
        "stop_share BETWEEN 0.02 AND 0.3 AND symbol_share < 0.05 AND fresh_phrase_share > 0.6",
        "n_words >= 20 AND stop_share NOT BETWEEN 0.005 AND 0.5",
    ),
    "variety": (
        "distinct_share >= 0.5 AND plain_share >= 0.8",
        "distinct_share < 0.5 * pow(n_words, -0.15)",
    ),
    "stutter": ("false", "stutter_share > 0.25"),
    "repeated_phrases": ("false", "fresh_phrase_share < 0.5"),
    "word_length": ("false", "mean_length NOT BETWEEN 2.5 AND 12"),
}
MAX_LABELLING_FUNCTIONS = 12
SHARD_ROWS = 2_500


@dataclass(frozen=True)
class Settings:
    """Quality classifier settings. ``good_share`` is the prior probability that a document is good.

    Accuracies are estimated from the votes on all documents. The scorer is trained on a sample of about
    ``sample_rows`` documents, and a document is kept if its score is at least ``threshold``.
    """

    labellers: Mapping[str, tuple[str, str]] = field(
        default_factory=LABELLING_FUNCTIONS.copy
    )
    good_share: float = 0.7
    feature_bits: int = 16
    sample_rows: int = 20_000
    iterations: int = 100
    penalty: float = 1e-4
    threshold: float = 0.5
    seed: int = 0


def classify_quality(
    docs: DataFrame,
    settings: Settings = Settings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, text_hash, n_votes, weak_label, score, keep`` per row, including duplicates and null ids.

    ``weak_label`` and ``score`` are the probabilities that the document is good according to the votes
    and the scorer, respectively. A score equal to the threshold is kept. Null or blank texts get no
    votes and score 0. If no sampled document has a vote, all other texts score ``good_share``.
    """
    if not 0 < len(settings.labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"use 1 to {MAX_LABELLING_FUNCTIONS} labellers, so that all patterns of votes fit in memory"
        )
    texts = select_keyed_texts(docs, id_col, text_col)

    def train_and_score() -> DataFrame:
        patterns = (
            _apply_labelling_functions(spread(texts.select("text")), settings)
            .groupBy("votes")
            .count()
            .toArrow()
        )
        votes = np.array(patterns["votes"].to_pylist(), np.int8).reshape(
            -1, len(settings.labellers)
        )
        counts = patterns["count"].to_numpy()
        weak_label = _posterior(
            estimate_accuracies(votes, counts, settings.good_share), settings.good_share
        )
        n_votes = size(array_remove("votes", 0))

        sample_key = uniform(settings.seed, col("doc_id"), col("text_hash")) * int(
            counts.sum()
        )
        sample = texts.filter(sample_key < settings.sample_rows).dropDuplicates(
            ["text_hash"]
        )
        sample = sample.select("text", col("text").alias("copy"))
        examples = (
            _apply_labelling_functions(sample, settings)
            .filter(n_votes > 0)
            .select(weak_label, col("copy").alias("text"))
        )
        scored = _apply_labelling_functions(
            spread(texts), settings, fit_scorer(examples, settings)
        )
        keep = (col("score") >= settings.threshold).alias("keep")
        return scored.select(
            "doc_id", "text_hash", n_votes.alias("n_votes"), weak_label, "score", keep
        )

    return materialize_in_small_batches(docs.sparkSession, "quality", train_and_score)


def drop_low_quality(
    docs: DataFrame,
    settings: Settings = Settings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that ``classify_quality`` keeps, unchanged."""
    low_quality = classify_quality(docs, settings, id_col, text_col).filter(
        ~col("keep")
    )
    return exclude_documents(
        docs,
        materialize(low_quality.select("doc_id", "text_hash"), "poor"),
        id_col,
        text_col,
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labelling function's accuracy when it votes, from the ``counts`` of each pattern of 1, -1 and 0.

    Assumes the functions make independent errors and are no worse than chance. Estimates are smoothed
    with pseudocounts of two correct votes out of three, to avoid extreme values when coverage is low.
    """
    accuracies = np.full(votes.shape[1], 2 / 3)
    n_votes = counts @ (votes != 0)
    while True:
        p_good = _sigmoid(_log_odds(prior) + votes @ _log_odds(accuracies))
        n_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        prev_accuracies = accuracies
        accuracies = ((n_correct + 2) / (n_votes + 3)).clip(0.5, 0.999)
        if np.abs(accuracies - prev_accuracies).max() < 1e-7:
            return accuracies


def fit_scorer(examples: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Train on ``weak_label, text`` and return the hashed feature weights followed by the intercept.

    One task fits each shard of the examples, and the weights are then averaged (Mann et al., 2009).
    """
    n_weights = (1 << settings.feature_bits) + 1
    n_shards = math.ceil(settings.sample_rows / SHARD_ROWS)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        weights = _fit_logistic_regression(
            to_sparse_rows(shard), shard["weak_label"].to_numpy(), n_weights, settings
        )
        return pa.table(
            {
                "place": np.arange(n_weights + 1),
                "total": np.append(weights, 1) * len(shard),
            }
        )

    vectors = map_texts(
        examples.withColumn("draw", xxhash64("text")),
        lambda batch: to_sparse_columns(
            extract_hashed_features(batch, settings.feature_bits)
        ),
        SPARSE_COLUMNS,
    )
    shards = vectors.withColumn("shard", pmod("draw", lit(n_shards))).repartition(
        2 * n_shards, "shard"
    )
    shard_weights = shards.groupBy("shard").applyInArrow(
        fit_shard, "place bigint, total double"
    )
    *totals, n_examples = sum_partials_by_index(
        shard_weights.filter(col("total") != 0), n_weights + 1
    )[:, 0]
    if not n_examples:
        return np.append(np.zeros(n_weights - 1), _log_odds(settings.good_share))
    return np.array(totals) / n_examples


def _fit_logistic_regression(
    rows: SparseRows, targets: np.ndarray, n_weights: int, settings: Settings
) -> np.ndarray:
    """Minimise cross-entropy against soft targets using Nesterov accelerated gradient descent."""
    rows = SparseRows(
        rows.sizes, rows.features.astype(np.intp), rows.values.astype(float)
    )
    # The curvature of the loss is bounded by a quarter of the mean squared row norm.
    step_size = 4 / (rows.values @ rows.values / len(targets) + 1)
    weights = lookahead = np.zeros(n_weights)
    for iteration in range(settings.iterations):
        errors = (_predict(rows, lookahead) - targets) / len(targets)
        gradient = np.bincount(
            rows.features, errors.repeat(rows.sizes) * rows.values, n_weights
        )
        gradient[-1] = errors.sum()
        prev_weights = weights
        weights = lookahead - step_size * (gradient + settings.penalty * lookahead)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights


def _predict(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(
        reduce_by_group(weights.take(rows.features) * rows.values, rows.sizes)
        + weights[-1]
    )


def _apply_labelling_functions(
    texts: DataFrame, settings: Settings, weights: np.ndarray | None = None
) -> DataFrame:
    """Replace ``text`` with its signals and ``votes``, plus ``score`` if model weights are given."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)
    output_cols = SIGNALS if weights is None else (*SIGNALS, "score")

    def compute_signals(batch: pa.Array) -> list:
        if broadcast_weights.value is None:
            return measure(batch)
        rows = extract_hashed_features(batch, settings.feature_bits)
        return [
            *measure(batch),
            np.where(rows.sizes > 0, _predict(rows, broadcast_weights.value), 0.0),
        ]

    votes = (
        when(col("n_words") == 0, 0)
        .when(expr(bad_expr), -1)
        .when(expr(good_expr), 1)
        .otherwise(0)
        for good_expr, bad_expr in settings.labellers.values()
    )
    return map_texts(
        texts, compute_signals, ", ".join(f"{name} double" for name in output_cols)
    ).withColumn("votes", array(*votes))


def _posterior(accuracies: np.ndarray, prior: float) -> Column:
    log_likelihood_ratio = sum(
        col("votes")[index] * weight
        for index, weight in enumerate(_log_odds(accuracies).tolist())
    )
    return (1 / (1 + exp(-log_likelihood_ratio - float(_log_odds(prior))))).alias(
        "weak_label"
    )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
