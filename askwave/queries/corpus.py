"""Queries for preprocessing and indexing the question-answer (QA) corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from askwave.functions import text
from askwave.jobs import training
from askwave.operators import corpus, tfidf
from askwave.plans.scratch import materialize, new_scratch_path
from askwave.queries.inputs import saved_index, load_qa_pairs
from askwave.sources.index_store import load_index
from askwave.sources.tables import QA_EDITS, QA_PAIRS


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each corpus question with the rules shared by training and serving."""
    return load_qa_pairs(spark, data_dir).select(
        "qa_id", text.clean_text("question").alias("question_processed")
    )


def clean_text_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply light cleaning, which preserves all content, to each corpus question."""
    return QA_PAIRS.load(spark, data_dir).select(
        "qa_id", text.clean_text_light("question").alias("question_light")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each cleaned corpus question into one row per term, with 1-based positions."""
    exploded_terms = posexplode(text.tokenize(text.clean_text("question"))).alias(
        "place", "term"
    )
    terms_df = load_qa_pairs(spark, data_dir).select("qa_id", exploded_terms)
    return terms_df.select("qa_id", (col("place") + 1).alias("position"), "term")


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corpus questions that lose terms when cleaning removes subsequent questions from the text."""
    return corpus.find_cleaning_losses(load_qa_pairs(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop QA pairs that are missing a question, answer or link."""
    return corpus.drop_incomplete(QA_PAIRS.load(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign QA pairs to a roughly 80/20 train/test split that is stable across corpus changes."""
    return corpus.with_split(QA_PAIRS.load(spark, data_dir)).select("qa_id", "split")


def split_exact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete QA pairs to a train/test split that holds out exactly 20%, rounded up."""
    return corpus.with_exact_split(QA_PAIRS.load(spark, data_dir)).select(
        "qa_id", "split"
    )


def fit_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the question and answer vocabularies on the training set and return the saved result."""
    return training.fit_vocabularies(
        spark, QA_PAIRS.path(data_dir), new_scratch_path(spark, "vocabularies")
    )


def answer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF vector of each training answer using the answer vocabulary."""
    train_df, _ = corpus.train_test_split(load_qa_pairs(spark, data_dir))
    vocabulary_df = materialize(
        tfidf.fit_vocabulary(train_df, "answer", train_df.count()), "vocabulary"
    )
    vectors_df = tfidf.build_term_vectors(
        train_df, ["qa_id"], text.tokenize("answer"), vocabulary_df
    )
    return tfidf.build_postings(vectors_df, "qa_id", weight=tfidf.QUERY_IDF_POWER).drop(
        "idf"
    )


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the index, then read back the term weights of each training question."""
    return load_index(spark, saved_index(spark, data_dir)).weights().drop("idf")


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corpus edits to the saved index and return the updated term weights."""
    index_path = saved_index(spark, data_dir)
    training.refresh_saved_index(spark, QA_EDITS.path(data_dir), index_path)
    return load_index(spark, index_path).weights().drop("plain_weight")


def export_processed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training set with its cleaned questions to CSV and read it back."""
    return training.export_corpus(
        spark, QA_PAIRS.path(data_dir), new_scratch_path(spark, "export")
    )


def apply_corpus_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the corpus table and return the result."""
    return training.merge_corpus_edits(
        spark,
        QA_PAIRS.path(data_dir),
        QA_EDITS.path(data_dir),
        new_scratch_path(spark, "corpus"),
    )
