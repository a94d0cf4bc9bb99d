"""Compute reachability and hop distances from source pages.

Uses multi-source breadth-first search (Then et al., "The more the merrier", 2014):
each source is one bit in a bitmask, so 63 searches share each pass over the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    explode,
    lit,
    zeroifnull,
)

from askwave.operators.graph import LinkGraph
from askwave.plans.link_loop import LinkLoop, link_loop, unroll
from askwave.plans.scratch import new_scratch_path
from askwave.sources.versions import Version, new_version

SOURCES_PER_PASS = 63
HOPS_PER_CHECKPOINT = 8


def find_reachable_pages(graph: LinkGraph, sources: Iterable[str]) -> DataFrame:
    """Return ``source_page, page, hops`` for every reachable page, with no depth limit."""
    with link_loop(graph.stored) as loop:
        results = [
            _decode_visits(graph, _compute_first_visits(graph, loop, batch), batch)
            for batch in batched(sources, SOURCES_PER_PASS)
        ]
    schema = "source_page string, page string, hops int"
    return (
        reduce(DataFrame.union, results)
        if results
        else graph.spark.createDataFrame([], schema)
    )


def _compute_first_visits(
    graph: LinkGraph, loop: LinkLoop, sources: Sequence[str]
) -> Version:
    """Write a ``visits`` table of ``node, mask, step``; ``mask`` encodes the sources that first reach the node at that step."""
    source_position = (
        array_position(lit(list(sources)), col("page")).cast("int").alias("place")
    )
    source_pages = (
        graph.stored.in_session(loop.spark)
        .read("pages")
        .filter(col("page").isin(*sources))
    )
    visits = source_pages.select("node", source_position).selectExpr(
        "node", "shiftleft(1L, place - 1) AS mask", "0 AS step"
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        return (
            loop.follow(frontier)
            .groupBy(col("dst").alias("node"))
            .agg(bit_or("mask").alias("mask"))
        )

    prior_steps = (
        Window.partitionBy("node")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_visit_mask = col("mask").bitwiseAND(
        bitwise_not(zeroifnull(bit_or("mask").over(prior_steps)))
    )
    path = new_scratch_path(graph.spark, "visits")
    for depth in count(0, HOPS_PER_CHECKPOINT):
        steps = range(depth + 1, depth + HOPS_PER_CHECKPOINT + 1)
        new_visits = unroll(
            visits.filter(col("step") == depth).drop("step"), expand_frontier, steps
        )
        with new_version(loop.spark, path) as checkpoint:
            visits = checkpoint.write(
                "visits",
                visits.union(new_visits)
                .withColumn("mask", first_visit_mask)
                .filter("mask != 0"),
            )
        if visits.filter(col("step") == steps[-1]).isEmpty():
            return checkpoint


def _decode_visits(
    graph: LinkGraph, checkpoint: Version, sources: Sequence[str]
) -> DataFrame:
    sources_in_mask = F.filter(lit(list(sources)), lambda _, i: bit_get("mask", i) == 1)
    visits = checkpoint.in_session(graph.spark).read("visits").join(graph.pages, "node")
    return visits.select(
        explode(sources_in_mask).alias("source_page"), "page", col("step").alias("hops")
    )
