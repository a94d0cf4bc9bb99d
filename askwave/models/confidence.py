"""Calibrate match scores to the probability of a correct match using isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor

from askwave.functions.scores import round_score
from askwave.sources.versions import get_current_version, new_version

# Number of score buckets. Bucketing bounds the size of the training table regardless of the input row count.
SCORE_STEPS = 10_000


def fit_confidence(labelled_matches: DataFrame) -> IsotonicRegressionModel:
    """Fit the non-decreasing function of ``score`` that minimizes squared error against ``is_correct``."""
    bucket_stats = labelled_matches.groupBy(_score_bucket()).agg(
        avg(col("is_correct").cast("double")).alias("label"),
        count("*").cast("double").alias("n"),
    )
    return IsotonicRegression(
        featuresCol="step", weightCol="n", predictionCol="confidence"
    ).fit(bucket_stats)


def with_confidence(matches: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Add a ``confidence`` column between 0 and 1, predicted from ``score``."""
    return model.transform(matches.select("*", _score_bucket())).drop("step")


def save_confidence(
    spark: SparkSession, model: IsotonicRegressionModel, path: str
) -> None:
    with new_version(spark, path) as version:
        model.save(version.path("model"))


def load_confidence(spark: SparkSession, path: str) -> IsotonicRegressionModel:
    return IsotonicRegressionModel.load(get_current_version(spark, path).path("model"))


def _score_bucket() -> Column:
    return floor(round_score("score") * SCORE_STEPS).cast("double").alias("step")
