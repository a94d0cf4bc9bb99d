"""Build and refresh the index of training questions used for all matching."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from askwave.functions.text import clean_text, text_key, tokenize
from askwave.operators import corpus, tfidf
from askwave.operators.search import SLICE_POSTINGS, SearchTables, build_tables
from askwave.plans.parallel import run_concurrently
from askwave.plans.scratch import (
    TableWriter,
    in_scratch,
    in_tidy,
    materialize,
    materialize_with_metrics,
)

EDIT_VERSION_COLUMNS = ("qa_id", "ts", "edit_id")


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings, saved with the index so that a refresh builds it the same way.

    A ``test_share`` of 0 indexes every complete pair, and an ``idf_power`` of 1 gives standard
    TF-IDF for both queries and stored questions.
    """

    test_share: float = corpus.TEST_FRACTION
    seed: int = corpus.SEED
    idf_power: int = tfidf.STORED_IDF_POWER
    slice_postings: int = SLICE_POSTINGS


@dataclass(frozen=True)
class Index:
    """The tables of a fitted index.

    ``rows`` are the training pairs with ``question_processed`` and its ``key``. ``questions`` has
    one unnormalized vector per key, whose ``id`` is the lowest ``qa_id`` with that cleaned question.
    ``applied_edits`` records the latest edit applied to each pair, and is None until the first refresh.
    """

    settings: IndexSettings
    n_rows: int
    first_qa_id: int | None
    rows: DataFrame
    vocabulary: DataFrame
    answer_vocabulary: DataFrame
    questions: SearchTables
    applied_edits: DataFrame | None = None

    def weights(self) -> DataFrame:
        """Return ``qa_id, term, tf, idf, plain_weight, weight``; matching uses ``weight``."""
        vectors = self.rows.select("qa_id", "key").join(self.questions.vectors, "key")
        return tfidf.build_postings(
            vectors,
            "qa_id",
            plain_weight=tfidf.QUERY_IDF_POWER,
            weight=self.settings.idf_power,
        )

    def reweighted(self, idf_power: int) -> SearchTables:
        """Rebuild the question search tables with a different ``idf_power``, without refitting."""
        vectors = self.questions.vectors.withColumn(
            "weights", tfidf.raw_weights(idf_power)
        )
        return build_tables(vectors, self.settings.slice_postings)


def build_index(
    pairs: DataFrame,
    settings: IndexSettings = IndexSettings(),
    writer: TableWriter = in_scratch,
) -> Index:
    """Drop incomplete pairs, hold out the test set and index the rest."""
    train, _ = corpus.train_test_split(pairs, settings.test_share, settings.seed)
    return fit_index(train, settings, writer)


def fit_index(
    train: DataFrame,
    settings: IndexSettings = IndexSettings(),
    writer: TableWriter = in_scratch,
) -> Index:
    """Index all the given pairs, which must be complete and have a unique ``qa_id``; ``writer`` writes the tables.

    Answers make up most of a corpus, so only a stored index gets a copy of the pairs. A scratch index reads its
    ``rows`` from ``train``, which must return the same pairs for as long as the index is used.
    """
    rows = _add_processed_question(train)
    if writer is in_scratch:
        cleaned, n_rows, first_qa_id = _persist_rows(
            rows.select("qa_id", "question_processed"), in_tidy
        )
    else:
        cleaned, n_rows, first_qa_id = _persist_rows(rows, writer)
        rows = cleaned
    vocabulary = tfidf.fit_vocabulary(cleaned, "question_processed", n_rows)
    answer_vocabulary = tfidf.fit_vocabulary(rows, "answer", n_rows)
    tables = _persist_tables(cleaned, vocabulary, answer_vocabulary, settings, writer)
    return Index(settings, n_rows, first_qa_id, rows, *tables)


def refresh_index(
    index: Index, edits: DataFrame, writer: TableWriter = in_scratch
) -> Index:
    """Apply edits incrementally, producing the same index as a full rebuild on the edited corpus.

    Only edited pairs are cleaned, and both vocabularies are updated from the removed and added rows.
    Every weight depends on the row count, so the vectors are recomputed. An edit that is no newer
    than one already applied is ignored, so late and duplicate batches are safe.
    """
    new_edits = materialize(
        _filter_unapplied_edits(corpus.get_latest_edits(edits), index.applied_edits),
        "edits",
    )
    upserts, _ = corpus.train_test_split(
        corpus.get_active_pairs(new_edits),
        index.settings.test_share,
        index.settings.seed,
    )
    added = _add_processed_question(upserts.select("qa_id", *corpus.PAIR_FIELDS))
    removed = index.rows.join(new_edits, "qa_id", "left_semi")
    unchanged = index.rows.join(new_edits, "qa_id", "left_anti")
    rows, n_rows, first_qa_id = _persist_rows(
        unchanged.unionByName(added, allowMissingColumns=True), writer
    )

    vocabulary = tfidf.update_vocabulary(
        index.vocabulary, removed, added, "question_processed", n_rows
    )
    answer_vocabulary = tfidf.update_vocabulary(
        index.answer_vocabulary, removed, added, "answer", n_rows
    )
    applied_edits = new_edits.select(*EDIT_VERSION_COLUMNS)
    if index.applied_edits is not None:
        applied_edits = applied_edits.union(
            index.applied_edits.join(new_edits, "qa_id", "left_anti")
        )
    tables = _persist_tables(
        rows, vocabulary, answer_vocabulary, index.settings, writer
    )
    return Index(index.settings, n_rows, first_qa_id, rows, *tables, applied_edits)


def _add_processed_question(pairs: DataFrame) -> DataFrame:
    cleaned = pairs.withColumn("question_processed", clean_text("question"))
    return cleaned.withColumn("key", text_key("question_processed"))


def _persist_rows(
    rows: DataFrame, writer: TableWriter
) -> tuple[DataFrame, int, int | None]:
    rows, metrics = materialize_with_metrics(
        rows, "rows", writer, n_rows=count("*"), first_qa_id=F.min("qa_id")
    )
    return rows, metrics["n_rows"], metrics["first_qa_id"]


def _persist_tables(
    rows: DataFrame,
    vocabulary: DataFrame,
    answer_vocabulary: DataFrame,
    settings: IndexSettings,
    writer: TableWriter,
) -> tuple[DataFrame, DataFrame, SearchTables]:
    """Write and return the vocabularies and the search tables.

    Few jobs read the answer vocabulary, so it is only written for a stored index.
    """

    def persist_question_tables() -> tuple[DataFrame, SearchTables]:
        persisted_vocabulary = writer("question_vocabulary", vocabulary)
        return persisted_vocabulary, _build_search_tables(
            rows, persisted_vocabulary, settings, writer
        )

    def persist_answer_vocabulary() -> DataFrame:
        return (
            answer_vocabulary
            if writer is in_scratch
            else writer("answer_vocabulary", answer_vocabulary)
        )

    (question_terms, search_tables), answer_terms = run_concurrently(
        rows.sparkSession, persist_question_tables, persist_answer_vocabulary
    )
    return question_terms, answer_terms, search_tables


def _build_search_tables(
    rows: DataFrame, vocabulary: DataFrame, settings: IndexSettings, writer: TableWriter
) -> SearchTables:
    questions = tfidf.deduplicate_texts(
        rows, "question_processed", F.min("qa_id").alias("id")
    )
    vectors = tfidf.build_term_vectors(
        questions, ["key", "id"], tokenize("text"), vocabulary
    )
    weighted = vectors.withColumn("weights", tfidf.raw_weights(settings.idf_power))
    return build_tables(weighted, settings.slice_postings, writer)


def _filter_unapplied_edits(
    edits: DataFrame, applied_edits: DataFrame | None
) -> DataFrame:
    if applied_edits is None:
        return edits
    joined = edits.join(
        applied_edits.select("qa_id", struct("ts", "edit_id").alias("applied")),
        "qa_id",
        "left",
    )
    return joined.filter(
        isnull("applied") | (struct("ts", "edit_id") > col("applied"))
    ).drop("applied")
