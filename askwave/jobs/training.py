"""Jobs for corpus ingestion, corpus updates and index training."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from askwave.functions.text import clean_text
from askwave.operators import corpus, evaluation
from askwave.operators.index import IndexSettings, build_index, fit_index, refresh_index
from askwave.operators.tfidf import STORED_IDF_POWER, fit_vocabulary
from askwave.plans.parallel import run_concurrently
from askwave.plans.scratch import clears_scratch, materialize
from askwave.plans.skew import with_running_aggregates
from askwave.session import get_shuffle_cleanup_session
from askwave.sources import qa_csv
from askwave.sources.index_store import add_index, load_index
from askwave.sources.keyed_table import KeyedTable
from askwave.sources.tables import QA_EDITS, QA_PAIRS, spread
from askwave.sources.versions import new_version

log = logging.getLogger(__name__)


@clears_scratch
def import_csv(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Ingest CSV files into the ``rows`` table, writing unparseable input to ``rejects``."""
    parsed_csv = qa_csv.read_csv_files(spark, csv_folder)
    with new_version(spark, output) as version:
        version.write("rejects", parsed_csv.rejects)
        return version.write("rows", parsed_csv.rows)


@clears_scratch
def train_from_csv(
    spark: SparkSession,
    csv_folder: str,
    index_path: str,
    test_share: float = corpus.TEST_FRACTION,
    seed: int = corpus.SEED,
) -> DataFrame:
    """Train and evaluate an index on CSV files, and return a one-row summary.

    Exactly ``test_share`` of the complete rows is held out. The index is saved along with the ``rejects``,
    the incomplete rows (``dropped``), the ``evaluation`` of each held-out row, the ``summary`` and
    the training rows as CSV. These outputs atomically replace any previous model.
    """
    cleanup_spark = get_shuffle_cleanup_session(spark)
    parsed_csv = qa_csv.read_csv_files(cleanup_spark, csv_folder, optional=["topic"])
    pairs = parsed_csv.rows
    offsets = _compute_id_offsets(parsed_csv.rows)
    split = corpus.with_exact_split(pairs, ["path", "row_no"], test_share, seed)
    train, test = corpus.separate_splits(_with_ids(split, offsets))

    with new_version(cleanup_spark, index_path) as version:
        index = add_index(
            version, fit_index(train, IndexSettings(test_share, seed), version.write)
        )
        evaluated, reject_counts, n_dropped, _ = run_concurrently(
            spark,
            lambda: version.write(
                "evaluation", evaluation.evaluate_predictions(test, index)
            ),
            lambda: version.write("rejects", parsed_csv.rejects)
            .groupBy("reason")
            .count()
            .collect(),
            lambda: version.write(
                "dropped", _with_ids(pairs.filter(~corpus.is_complete()), offsets)
            ).count(),
            lambda: qa_csv.write_corpus_csv(index.rows, version.path("training_csv")),
        )
        log.info(
            "rejected: %s; incomplete rows: %d",
            dict(reject_counts) or "nothing",
            n_dropped,
        )
        summary = evaluation.training_summary(evaluated, index).select(
            _scalar_count(pairs).alias("n_read"),
            "n_train",
            "n_test",
            _scalar_count(index.vocabulary).alias("question_terms"),
            _scalar_count(index.answer_vocabulary).alias("answer_terms"),
            "precision_at_1",
            "avg_similarity",
        )
        return version.in_session(spark).write("summary", summary)


def fit_vocabularies(spark: SparkSession, pairs_path: str, output: str) -> DataFrame:
    """Save only the question and answer vocabularies (``field, term, df, idf``) and the training row count."""
    train, _ = corpus.train_test_split(spread(QA_PAIRS.read(spark, pairs_path)))
    n_rows = train.count()
    question_vocab, answer_vocab = (
        fit_vocabulary(train, text, n_rows).select(lit(field).alias("field"), "*")
        for field, text in (("question", clean_text("question")), ("answer", "answer"))
    )
    with new_version(spark, output) as version:
        version.facts["n_rows"] = n_rows
        return version.write("vocabularies", question_vocab.union(answer_vocab))


@clears_scratch
def index_corpus(
    spark: SparkSession,
    pairs_path: str,
    index_path: str,
    test_share: float = corpus.TEST_FRACTION,
    seed: int = corpus.SEED,
    idf_power: int = STORED_IDF_POWER,
) -> None:
    """Build and save the index for a corpus table."""
    settings = IndexSettings(test_share, seed, idf_power)
    cleanup_spark = get_shuffle_cleanup_session(spark)
    with new_version(cleanup_spark, index_path) as version:
        add_index(
            version,
            build_index(
                spread(QA_PAIRS.read(cleanup_spark, pairs_path)),
                settings,
                version.write,
            ),
        )


@clears_scratch
def refresh_saved_index(spark: SparkSession, edits_path: str, index_path: str) -> None:
    """Apply edits to a saved index. The index remains available during the update, even if the job fails."""
    index = load_index(spark, index_path)
    with new_version(spark, index_path) as version:
        add_index(
            version,
            refresh_index(index, QA_EDITS.read(spark, edits_path), version.write),
        )


def export_corpus(spark: SparkSession, pairs_path: str, output: str) -> DataFrame:
    """Export the training rows and their cleaned questions to CSV, then read back and return the export."""
    train, _ = corpus.train_test_split(spread(QA_PAIRS.read(spark, pairs_path)))
    with new_version(spark, output) as version:
        qa_csv.write_corpus_csv(
            train.withColumn("question_processed", clean_text("question")),
            version.path("csv"),
        )
    return qa_csv.read_corpus_csv(spark, version.path("csv"))


def merge_corpus_edits(
    spark: SparkSession, pairs_path: str, edits_path: str, table_path: str
) -> DataFrame:
    """Upsert edits into the corpus table and return its active pairs. A new table is seeded from ``pairs_path``."""
    table = corpus_table(spark, table_path)
    revisions = corpus.get_latest_edits(QA_EDITS.read(spark, edits_path))
    if not table.exists():
        revisions = revisions.unionByName(
            corpus.as_revisions(QA_PAIRS.read(spark, pairs_path))
        )
    table.merge(revisions)
    return corpus.get_active_pairs(table.read()).select(
        "qa_id", *corpus.PAIR_FIELDS, col("ts").alias("edited_at")
    )


def corpus_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each pair's latest revision. Tombstones stop out-of-order edits from undoing deletes."""
    return KeyedTable(spark, path, key=["qa_id"], order=["ts", "edit_id"])


def _compute_id_offsets(df: DataFrame) -> DataFrame:
    """Return ``path, offset``, the record count of all preceding files. Only the file list is sorted."""
    file_counts = df.groupBy("path").agg(F.max("row_no").alias("n_records"))
    return materialize(
        with_running_aggregates(
            file_counts, [], ["path"], sums={"offset": col("n_records")}
        ),
        "offsets",
    )


def _with_ids(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add a ``qa_id`` that increases monotonically with path and row number."""
    return df.join(offsets, "path").select(
        (col("offset") + col("row_no")).alias("qa_id"), *df.columns
    )


def _scalar_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
