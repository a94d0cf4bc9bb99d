"""Jobs that run personalized PageRank on a link graph."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, md5, sha2

from askwave.operators import rank_steps
from askwave.operators.graph import build_graph, fingerprint
from askwave.operators.pagerank import (
    DAMPING,
    Run,
    StoppingCriteria,
    rank_with_warm_start,
    rank_pages,
)
from askwave.plans.parallel import run_concurrently
from askwave.plans.scratch import clears_scratch, materialize
from askwave.sources import edge_text
from askwave.sources.storage import OwnedDirectory, StoragePath
from askwave.sources.tables import PAGE_LINKS, SOURCE_PAGES
from askwave.sources.versions import get_current_version, new_version

log = logging.getLogger(__name__)

REPORTED_PAGES = 5


@clears_scratch
def rank_edge_files(
    spark: SparkSession,
    edge_folder: str,
    source_page: str | None,
    output: str,
    damping: float = DAMPING,
    max_steps: int = StoppingCriteria.max_steps,
    tolerance: float = StoppingCriteria.tolerance,
) -> DataFrame:
    """Run PageRank on edge list files for one source page.

    Writes the ``ranks``, a ``text`` export of them, a per-iteration ``trace``, and a
    ``report`` with the total rank and the top pages.
    """
    graph = build_graph(edge_text.read_edges(spark, edge_folder))
    log.info("ranking %(n_pages)d pages with %(n_edges)d edges", graph.size)
    ranking = rank_pages(
        graph, [Run(source_page, damping)], StoppingCriteria(max_steps, tolerance)
    )
    with new_version(spark, output) as version:
        version.facts.update(graph.size)
        ranks = version.write("ranks", ranking.ranks)
        report, _, _ = run_concurrently(
            spark,
            lambda: version.write("report", _report(ranks)).collect(),
            lambda: version.write("trace", ranking.trace.coalesce(1)),
            lambda: edge_text.write_ranks(ranks, version.path("text")),
        )
    for row in ranking.trace.collect():
        log.info(
            "step %d: largest change %s, total %.6f, converged %s",
            row.step,
            row.max_change,
            row.total_rank,
            row.converged,
        )
    for row in sorted(report, key=lambda row: row.position):
        log.info("%d. %s: %.6f", row.position, row.page, row.rank)
    return ranks


@clears_scratch
def rank_from_sources(
    spark: SparkSession,
    links_path: str,
    sources_path: str,
    output: str,
    damping: float = DAMPING,
    max_steps: int = StoppingCriteria.max_steps,
    tolerance: float = StoppingCriteria.tolerance,
) -> DataFrame:
    """Run PageRank for every source page and write the ranks partitioned by source.

    Iterations are checkpointed under ``<output>/progress``. An interrupted run resumes from there unless
    the links or settings have changed. A successful run deletes the checkpoint directory only if it created it.
    """
    edges = PAGE_LINKS.read(spark, links_path)
    checkpoint = f"{output}/progress/{fingerprint(edges)}"
    owned_dir = (
        None
        if StoragePath(spark, checkpoint).exists()
        else OwnedDirectory(spark, checkpoint)
    )
    runs = (
        Run(source, damping)
        for source in source_pages(SOURCE_PAGES.read(spark, sources_path))
    )
    ranking = rank_pages(
        build_graph(edges, f"{checkpoint}/graph"),
        runs,
        StoppingCriteria(max_steps, tolerance),
        checkpoint,
    )
    with new_version(spark, output) as version:
        version.write("trace", ranking.trace.coalesce(1))
        # A URL can be too long for a directory name, so partition by its hash.
        keyed_ranks = ranking.ranks.withColumn("source", md5("source_page"))
        ranks = version.write("ranks", keyed_ranks, ["source"]).drop("source")
    if owned_dir:
        owned_dir.remove()
    return ranks


def read_source_ranks(spark: SparkSession, output: str, source_page: str) -> DataFrame:
    """Read one source's ranks from the output of ``rank_from_sources``, using partition pruning."""
    source_hash = hashlib.md5(source_page.encode(), usedforsecurity=False).hexdigest()
    return (
        get_current_version(spark, output)
        .read("ranks")
        .filter(col("source") == source_hash)
        .drop("source")
    )


@clears_scratch
def export_source_rankings(
    spark: SparkSession,
    edge_folder: str,
    sources_path: str,
    output: str,
    damping: float = DAMPING,
    max_steps: int = StoppingCriteria.max_steps,
    tolerance: float = StoppingCriteria.tolerance,
) -> DataFrame:
    """Run PageRank on edge list files for every source page, and export each ranking separately as text.

    The ``sources`` table lists each source's ``folder``, iteration count, convergence flag and total rank.
    Returns the exported lines, read back and joined with the unrounded ``ranks``.
    """
    graph = build_graph(edge_text.read_edges(spark, edge_folder))
    runs = (
        Run(source, damping)
        for source in source_pages(SOURCE_PAGES.read(spark, sources_path))
    )
    ranking = rank_pages(graph, runs, StoppingCriteria(max_steps, tolerance))
    with new_version(spark, output) as version:
        # A source can be an arbitrary string, so use its hash as the directory name.
        ranks = version.write(
            "ranks", ranking.ranks.withColumn("source", sha2("source_page", 256))
        )
        edge_text.write_ranks(ranks, version.path("text"), "source")
        source_summary = ranks.select(
            "source", "source_page", "iterations", "converged", "total_rank"
        ).distinct()
        folder = format_string("text/source=%s", "source")
        version.write(
            "sources", source_summary.withColumn("folder", folder).drop("source")
        )
    lines = edge_text.read_rank_lines(spark, version.path("text"), "source")
    return lines.join(ranks, ["source", "page"], "left").select(
        "source_page", "page", "rank", "rank_text"
    )


@clears_scratch
def compare_sources(
    spark: SparkSession,
    links_path: str,
    source_a: str,
    source_b: str,
    output: str,
    max_steps: int = 20,
) -> DataFrame:
    """Write a per-page comparison of the ranks for two sources, with a ``report`` on each ranking."""
    graph = build_graph(PAGE_LINKS.read(spark, links_path))
    ranks = materialize(
        rank_pages(
            graph, [Run(source_a), Run(source_b)], StoppingCriteria(max_steps)
        ).ranks,
        "ranks",
    )
    with new_version(spark, output) as version:
        version.write("report", _report(ranks))
        return version.write(
            "comparison", rank_steps.compare_sources(ranks, source_a, source_b)
        )


@clears_scratch
def start_rank_table(
    spark: SparkSession,
    links_path: str,
    source_page: str | None,
    table_path: str,
    damping: float = DAMPING,
) -> DataFrame:
    """Initialize the rank table for one source page, to be updated after later crawls."""
    edges = PAGE_LINKS.read(spark, links_path)
    run = Run(source_page, damping)
    ranks = rank_pages(build_graph(edges), [run]).ranks
    initial_ranks = ranks.withColumn("previous_rank", lit(None).cast("double"))
    return _save_rank_table(initial_ranks, run, fingerprint(edges), table_path)


@clears_scratch
def rerank_after_crawl(
    spark: SparkSession,
    links_path: str,
    crawl_folder: str,
    table_path: str,
    total_error: float = 0.001,
) -> DataFrame:
    """Update the rank table from the union of the link table and the edges in a directory of crawl files."""
    edges = PAGE_LINKS.read(spark, links_path).union(
        edge_text.read_edges(spark, crawl_folder)
    )
    return update_rank_table(edges, table_path, total_error)


def update_rank_table(
    edges: DataFrame, table_path: str, total_error: float = 0.001
) -> DataFrame:
    """Recompute ``page, rank, previous_rank`` for an extended graph, warm-starting from the saved ranks.

    The L1 error of the new ranks is at most ``total_error``. This is a no-op if the table was last
    updated with the same edges.
    """
    current_version = get_current_version(edges.sparkSession, table_path)
    edges_fingerprint = fingerprint(edges)
    if (
        current_version.facts["edges"] == edges_fingerprint
        and current_version.facts["updated"]
    ):
        return current_version.read("ranks")
    run = Run(**current_version.facts["run"])
    old_ranks = current_version.read("ranks").select("page", "rank")
    new_ranks = rank_with_warm_start(
        build_graph(edges), run, old_ranks, total_error
    ).ranks
    merged_ranks = new_ranks.join(
        old_ranks.withColumnRenamed("rank", "previous_rank"), "page", "left"
    )
    return _save_rank_table(
        merged_ranks, run, edges_fingerprint, table_path, updated=True
    )


def source_pages(sources: DataFrame) -> Iterator[str]:
    """Iterate over the distinct source pages in sorted order.

    They are job parameters, so they are fetched to the driver, one partition at a time.
    """
    return (
        row.source_page
        for row in sources.dropna().distinct().orderBy("source_page").toLocalIterator()
    )


def _report(ranks: DataFrame) -> DataFrame:
    """Return each ranking's top pages with its iteration count, convergence flag and total rank."""
    return rank_steps.get_top_pages(ranks, ["source_page"], REPORTED_PAGES)


def _save_rank_table(
    ranks: DataFrame, run: Run, edges_fingerprint: str, path: str, updated: bool = False
) -> DataFrame:
    with new_version(ranks.sparkSession, path) as version:
        version.facts.update(run=vars(run), edges=edges_fingerprint, updated=updated)
        return version.write("ranks", ranks.select("page", "rank", "previous_rank"))
