"""Building blocks for a single PageRank step, and summaries of the final ranks.

The step functions take a table with one row per ``node`` and one column per ranking, so multiple
rankings share a single pass over the links. A node can be a numeric ID or a page URL, and a
missing row means rank 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when, zeroifnull

from askwave.functions.scores import round_rank
from askwave.plans.scratch import materialize
from askwave.plans.skew import lookup, top_per_key

# Rank changes below this threshold are treated as floating-point error and reported as 0.
NOISE_FLOOR = 1e-12


def initialize_ranks(pages: DataFrame, sources: Mapping[str, str | None]) -> DataFrame:
    """Add one rank column per key of ``sources``, set to 1 for its source page and 0 otherwise."""
    return pages.withColumns(
        {
            name: when(col("page") == lit(source), 1.0).otherwise(0.0)
            for name, source in sources.items()
        }
    )


def compute_contributions(
    links_with_ranks: DataFrame, rank_cols: Sequence[str]
) -> DataFrame:
    """Compute each link's contribution to its target, given ranks joined to the links' ``dst`` and ``share``."""
    return links_with_ranks.selectExpr(
        "dst AS node", *(f"{name} * share AS {name}" for name in rank_cols)
    )


def sum_contributions(contributions: DataFrame, rank_cols: Sequence[str]) -> DataFrame:
    """Sum the incoming contributions for each node."""
    return contributions.groupBy("node").sum(*rank_cols).toDF("node", *rank_cols)


def update_ranks(
    contributions: DataFrame, restarts: DataFrame, dampings: Mapping[str, float]
) -> DataFrame:
    """Compute the next ranks as ``damping * inflow + (1 - damping) * restart weight``.

    Restart weights are unioned into the same aggregation to avoid a join. Rank at dangling
    nodes (pages without out-links) is lost, so the total may fall below 1.
    """
    link_terms = contributions.selectExpr(
        "node", *(f"{name} * {d!r}D AS {name}" for name, d in dampings.items())
    )
    restart_terms = restarts.selectExpr(
        "node", *(f"{name} * {1 - d!r}D AS {name}" for name, d in dampings.items())
    )
    return sum_contributions(link_terms.union(restart_terms), list(dampings))


def compute_rank_changes(
    old_ranks: DataFrame,
    new_ranks: DataFrame,
    keys: Sequence[str],
    rank_cols: Sequence[str],
) -> DataFrame:
    """Return the new ranks with their absolute difference from the old ranks in ``<name>_change``."""
    old_ranks = old_ranks.selectExpr(
        *keys, *(f"{name} AS {name}_old" for name in rank_cols)
    )
    return new_ranks.join(old_ranks, list(keys), "full").selectExpr(
        *keys,
        *(f"zeroifnull({name}) AS {name}" for name in rank_cols),
        *(
            f"abs(zeroifnull({name}) - zeroifnull({name}_old)) AS {name}_change"
            for name in rank_cols
        ),
    )


def progress(name: str) -> Column:
    """Aggregate one ranking's convergence metrics over the output of ``compute_rank_changes``."""
    return expr(
        f"struct(max({name}_change) AS max_change, sum({name}_change) AS total_change, "
        f"sum({name}) AS total_rank, count_if({name} > 0) AS n_reached) AS {name}"
    )


def compute_link_flows(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``src, dst, n_links, contribution, inflow_share`` for links with positive source rank, before damping."""
    sources = ranks.filter(col("rank") > 0).select(col("page").alias("src"), "rank")
    flows = lookup(links, sources, "src", "inner").withColumn(
        "contribution", col("rank") * col("share")
    )
    inflows = flows.groupBy("dst").agg(F.sum("contribution").alias("inflow"))
    inflow_share = try_divide("contribution", "inflow").alias("inflow_share")
    return lookup(flows, inflows, "dst").select(
        "src", "dst", "n_links", "contribution", inflow_share
    )


def compute_residuals(
    ranks: DataFrame, links: DataFrame, source_page: str | None, damping: float
) -> DataFrame:
    """Run one more step and return ``page, inflow, next_rank, change`` to show which pages have not converged."""
    current_ranks = materialize(
        ranks.select(col("page").alias("node"), "rank"), "ranks"
    )
    contributions = compute_contributions(
        links.join(current_ranks, col("src") == col("node")), ["rank"]
    )
    inflow = materialize(sum_contributions(contributions, ["rank"]), "inflow")
    restarts = initialize_ranks(
        current_ranks.select("node", col("node").alias("page")), {"rank": source_page}
    )
    changes = compute_rank_changes(
        current_ranks,
        update_ranks(inflow, restarts, {"rank": damping}),
        ["node"],
        ["rank"],
    )
    return changes.join(
        inflow.withColumnRenamed("rank", "inflow"), "node", "left"
    ).selectExpr(
        "node AS page",
        "zeroifnull(inflow) AS inflow",
        "rank AS next_rank",
        f"if(rank_change >= {NOISE_FLOOR}, rank_change, 0) AS change",
    )


def compute_rank_mass(ranks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``total_rank`` per ranking. Any shortfall from 1 is rank lost at dangling nodes."""
    return ranks.groupBy(*by).agg(F.sum("rank").alias("total_rank"))


def get_top_pages(ranks: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` pages per ranking with their ``position``, breaking ties by ascending URL."""
    return top_per_key(ranks, by, [round_rank("rank").desc(), "page"], k)


def compare_sources(ranks: DataFrame, source_a: str, source_b: str) -> DataFrame:
    """Pivot two rankings into ``page, source_a, source_b, rank_a, rank_b``, filling missing ranks with 0."""
    sources = {"a": source_a, "b": source_b}
    return (
        ranks.filter(col("source_page").isin(source_a, source_b))
        .groupBy("page")
        .agg(
            *(
                lit(source).alias(f"source_{suffix}")
                for suffix, source in sources.items()
            ),
            *(
                zeroifnull(
                    F.max(when(col("source_page") == source, col("rank")))
                ).alias(f"rank_{suffix}")
                for suffix, source in sources.items()
            ),
        )
    )
