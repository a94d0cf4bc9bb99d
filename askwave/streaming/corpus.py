"""Incrementally update the cleaned corpus from a stream of edits that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askwave.functions.text import clean_text
from askwave.jobs.training import corpus_table
from askwave.operators import corpus
from askwave.sources.tables import QA_EDITS, QA_PAIRS, spread
from askwave.streaming.runner import Pace, start


def follow_corpus_edits(
    spark: SparkSession,
    pairs_path: str,
    edits_path: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert each batch of edits into a corpus table initialized from the Q&A pairs.

    The table tracks the latest edit applied to each pair, so the stream itself is stateless.
    """
    table = corpus_table(spark, f"{output}/corpus")

    def upsert_revisions(revisions: DataFrame) -> None:
        table.merge(revisions.withColumn("question_processed", clean_text("question")))

    if not table.exists():
        upsert_revisions(corpus.as_revisions(spread(QA_PAIRS.read(spark, pairs_path))))
    edits = QA_EDITS.stream(spark, edits_path, pace.files_per_batch)
    return start(
        edits,
        output,
        lambda batch, _: upsert_revisions(corpus.get_latest_edits(batch)),
        pace,
    )


def read_current_corpus(spark: SparkSession, output: str) -> DataFrame:
    """Return the complete pairs as of the last batch, with ``question_processed`` and the latest ``edit_id``."""
    return corpus.drop_incomplete(
        corpus.get_active_pairs(corpus_table(spark, f"{output}/corpus").read())
    )
