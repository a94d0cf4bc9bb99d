"""Queries for link graph analysis and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from askwave.jobs import ranking
from askwave.operators import graph, pagerank, rank_steps, reach, traps, walks
from askwave.operators.pagerank import DAMPING, Run, StoppingCriteria
from askwave.plans.parallel import run_concurrently
from askwave.plans.scratch import new_scratch_path
from askwave.queries.inputs import (
    rank_from_all_sources,
    rank_from_first_source,
    get_first_source,
    load_link_graph,
    get_first_sources,
)
from askwave.queries.reports import link_usage
from askwave.sources import edge_text
from askwave.sources.tables import EDGE_LINES, PAGE_LINKS, QA_PAIRS, SOURCE_PAGES

SWEPT_DAMPINGS = (0.5, 0.7, 0.85, 0.9)


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages in the link graph."""
    return graph.vertices(PAGE_LINKS.load(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the link graph: pages, edges, duplicate edges, dangling pages and maximum degrees."""
    return graph.summarize(PAGE_LINKS.load(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's out-links, out-degree and in-degree."""
    return graph.build_adjacency_list(PAGE_LINKS.load(spark, data_dir))


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages reachable from each source page, with their hop counts."""
    return reach.find_reachable_pages(
        load_link_graph(spark, data_dir),
        ranking.source_pages(SOURCE_PAGES.load(spark, data_dir)),
    )


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize ranks to 1 for the first source page and 0 for all other pages."""
    return rank_steps.initialize_ranks(
        vertices(spark, data_dir), {"rank": get_first_source(spark, data_dir)}
    )


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank from the first source page."""
    return rank_from_first_source(spark, data_dir).select(
        "page", "rank", "iterations", "converged"
    )


def multi_source_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank independently for each source page in a single run."""
    ranks_df = ranking.rank_from_sources(
        spark,
        PAGE_LINKS.path(data_dir),
        SOURCE_PAGES.path(data_dir),
        new_scratch_path(spark, "ranks"),
    )
    return ranks_df.select("source_page", "page", "rank", "iterations", "converged")


def pagerank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum rank change, total rank and number of pages reached per source and iteration."""
    return rank_from_all_sources(spark, data_dir).trace.drop("damping")


def rank_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total rank per source, showing how much mass is lost at dangling pages."""
    return rank_steps.compute_rank_mass(
        rank_from_all_sources(spark, data_dir).ranks, ["source_page"]
    )


def top_pages_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-ranked pages for each source page."""
    ranks_df = rank_from_all_sources(
        spark, data_dir, StoppingCriteria(max_steps=50)
    ).ranks
    return rank_steps.get_top_pages(ranks_df, ["source_page"], 3).select(
        "source_page", "position", "page", "rank"
    )


def compare_source_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank from the first two source pages in sort order."""
    sources = get_first_sources(spark, data_dir, 2)
    if len(sources) < 2:
        return spark.createDataFrame(
            [],
            "page string, source_a string, source_b string, rank_a double, rank_b double",
        )
    return ranking.compare_sources(
        spark,
        PAGE_LINKS.path(data_dir),
        *sources,
        new_scratch_path(spark, "comparison"),
    )


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages, total rank and iteration count for each damping factor."""
    source = get_first_source(spark, data_dir)
    ranks_df = pagerank.rank_pages(
        load_link_graph(spark, data_dir),
        [Run(source, damping) for damping in SWEPT_DAMPINGS],
    ).ranks
    damping_pct = F.round(col("damping") * 100).cast("int").alias("damping_pct")
    top_pages_df = rank_steps.get_top_pages(ranks_df, ["damping"], 5)
    return top_pages_df.select(
        damping_pct, "position", "page", "rank", "total_rank", "iterations", "converged"
    )


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's rank contribution and its share of the destination page's inflow."""
    return rank_steps.compute_link_flows(
        rank_from_first_source(spark, data_dir),
        _load_links_with_shares(spark, data_dir),
    )


def rank_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's inflow and residual (the rank change from one more iteration)."""
    ranks_df = rank_from_first_source(spark, data_dir)
    source = get_first_source(spark, data_dir)
    return rank_steps.compute_residuals(
        ranks_df, _load_links_with_shares(spark, data_dir), source, DAMPING
    )


def write_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first source's ranks as TSV with six decimal places and read them back."""
    output_path = new_scratch_path(spark, "rank-text")
    edge_text.write_ranks(rank_from_first_source(spark, data_dir), output_path)
    return edge_text.read_ranks(spark, output_path)


def demand_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with restart weights proportional to how often each answer page is served."""
    link_graph, usage_df = run_concurrently(
        spark,
        lambda: load_link_graph(spark, data_dir),
        lambda: link_usage(spark, data_dir),
    )
    demand_df = usage_df.select(
        col("link").alias("page"), col("n_served").alias("demand")
    )
    return pagerank.rank_by_demand(link_graph, demand_df).select(
        "page", "weight", "rank", "iterations"
    )


def rerank_after_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update saved ranks for a new crawl, to an L1 error of at most 0.001, and return the old and new ranks."""
    table_path = new_scratch_path(spark, "rank-table")
    ranking.start_rank_table(
        spark, PAGE_LINKS.path(data_dir), get_first_source(spark, data_dir), table_path
    )
    crawled_edges_df = edge_text.parse_edges(EDGE_LINES.load(spark, data_dir), "line")
    updated_ranks_df = ranking.update_rank_table(
        PAGE_LINKS.load(spark, data_dir).union(crawled_edges_df), table_path
    )
    return updated_ranks_df.select(
        "page", col("previous_rank").alias("old_rank"), col("rank").alias("new_rank")
    )


def approx_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten related pages for each answer page by approximate personalized PageRank."""
    answer_pages_df = QA_PAIRS.load(spark, data_dir).select(col("link").alias("page"))
    return walks.related_pages(load_link_graph(spark, data_dir), answer_pages_df)


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spider traps (closed groups of pages that accumulate rank) and the total rank in each."""
    link_graph = load_link_graph(spark, data_dir)
    run = Run(get_first_source(spark, data_dir))
    traps_df, rank_result = run_concurrently(
        spark,
        lambda: traps.find_traps(link_graph),
        lambda: pagerank.rank_pages(link_graph, [run]),
    )
    return traps.with_trap_ranks(traps_df, rank_result.ranks)


def _load_links_with_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.with_transition_probabilities(
        graph.count_links(PAGE_LINKS.load(spark, data_dir))
    )
