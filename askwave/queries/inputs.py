"""Shared query inputs: the index and link graph built from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwave.jobs import ranking, training
from askwave.operators import corpus
from askwave.operators.graph import LinkGraph, build_graph
from askwave.operators.index import Index, build_index
from askwave.operators.pagerank import Ranking, Run, StoppingCriteria, rank_pages
from askwave.plans.scratch import new_scratch_path
from askwave.sources.tables import PAGE_LINKS, QA_PAIRS, SOURCE_PAGES, spread


def load_qa_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(QA_PAIRS.load(spark, data_dir))


def load_held_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.train_test_split(QA_PAIRS.load(spark, data_dir))[1]


def build_corpus_index(spark: SparkSession, data_dir: str) -> Index:
    return build_index(load_qa_pairs(spark, data_dir))


def saved_index(spark: SparkSession, data_dir: str) -> str:
    """Build and save the index, and return its path."""
    index_path = new_scratch_path(spark, "index")
    training.index_corpus(spark, QA_PAIRS.path(data_dir), index_path)
    return index_path


def load_link_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return build_graph(PAGE_LINKS.load(spark, data_dir))


def get_first_sources(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    sources_df = SOURCE_PAGES.load(spark, data_dir).dropna().distinct()
    return [row.source_page for row in sources_df.orderBy("source_page").take(n)]


def get_first_source(spark: SparkSession, data_dir: str) -> str | None:
    """Return the source page for single-source queries: the first in sort order, or None if there are none."""
    return next(iter(get_first_sources(spark, data_dir, 1)), None)


def rank_from_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_pages(
        load_link_graph(spark, data_dir), [Run(get_first_source(spark, data_dir))]
    ).ranks


def rank_from_all_sources(
    spark: SparkSession,
    data_dir: str,
    stopping_criteria: StoppingCriteria = StoppingCriteria(),
) -> Ranking:
    runs = map(Run, ranking.source_pages(SOURCE_PAGES.load(spark, data_dir)))
    return rank_pages(load_link_graph(spark, data_dir), runs, stopping_criteria)
