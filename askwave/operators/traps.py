"""Detect spider traps: closed groups of pages that accumulate rank and never pass it on.

A trap is a strongly connected component with at least one edge and no outgoing edges. Each page is
labelled with its node hash (``lot``), and label propagation finds the minimum label it can reach (``low``).
All pages in a trap converge to the label of one member, the ``leader``. A trap is therefore exactly the
set of pages reachable from a leader, provided they all have that leader's label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, xxhash64, zeroifnull

from askwave.operators.graph import LinkGraph
from askwave.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from askwave.plans.skew import lookup

# Dangling pages (no out-links) share the minimum label, so the first phase excludes every page that reaches one.
DEAD_END = -(2**63)


def find_traps(graph: LinkGraph) -> DataFrame:
    """Return ``page, trap, n_pages, n_entering`` for every page in a trap, identified by its minimum page."""
    return materialize_result(
        graph.spark,
        "traps",
        lambda: _summarize_traps(graph, _find_trapped_nodes(graph)),
    )


def with_trap_ranks(traps: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``trap_rank``, the total rank of each page's trap, from a ``page, rank`` table."""
    trap_ranks = (
        traps.join(ranks, "page").groupBy("trap").agg(F.sum("rank").alias("trap_rank"))
    )
    return lookup(traps, trap_ranks, "trap").select(*traps.columns, "trap_rank")


def _find_trapped_nodes(graph: LinkGraph) -> DataFrame:
    """Return ``lot, leader`` for the pages in traps. ``lot`` is the node's hash, which is unique per node."""
    links = materialize(
        graph.links.select(xxhash64("src").alias("src"), xxhash64("dst").alias("dst")),
        "lots",
    )
    node_hash = xxhash64("node")
    initial_labels = graph.pages.select(
        node_hash.alias("lot"),
        when(col("out_degree") > 0, node_hash).otherwise(DEAD_END).alias("low"),
    )
    candidates = (
        _propagate_min_labels(initial_labels, links)
        .filter(col("low") != DEAD_END)
        .toDF("lot", "leader")
    )

    labelled_links = links.join(candidates.toDF("src", "leader"), "src").join(
        candidates.toDF("dst", "next_leader"), "dst", "left"
    )
    labelled_links = materialize(
        labelled_links.withColumn(
            "stays", col("leader").eqNullSafe(col("next_leader"))
        ),
        "labelled",
    )
    reversed_links = (
        labelled_links.filter("stays").select("dst", "src").toDF("src", "dst")
    )
    ancestor_labels = _propagate_min_labels(
        candidates.select("lot", col("lot").alias("low")), reversed_links
    )
    components = materialize(
        candidates.join(ancestor_labels, "lot")
        .filter(col("low") == col("leader"))
        .drop("low"),
        "groups",
    )

    exit_nodes = (
        labelled_links.filter(~col("stays")).select(col("src").alias("lot")).distinct()
    )
    return lookup(
        components,
        components.join(exit_nodes, "lot").select("leader").distinct(),
        "leader",
        "left_anti",
    )


def _propagate_min_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update each ``lot, low`` row to the minimum label reachable through ``links``.

    In each iteration, a page takes labels from its link targets and from the page its current label identifies,
    which it is known to reach. This pointer jumping makes the iteration count logarithmic in the path length.
    """
    labels = materialize(labels, "lows")
    while True:
        edges = links.union(labels.toDF("src", "dst"))
        messages = edges.join(labels.toDF("dst", "low"), "dst").select(
            col("src").alias("lot"), "low"
        )
        candidates = messages.unionByName(
            labels.withColumn("before", col("low")), allowMissingColumns=True
        )
        updated = candidates.groupBy("lot").agg(
            F.min("low").alias("low"), F.min("before").alias("before")
        )
        updated, metrics = materialize_with_metrics(
            updated, "lows", moved=count_if(col("low") < col("before"))
        )
        labels = updated.drop("before")
        if not metrics["moved"]:
            return labels


def _summarize_traps(graph: LinkGraph, trapped_nodes: DataFrame) -> DataFrame:
    members = graph.pages.join(trapped_nodes, xxhash64("node") == col("lot")).select(
        "node", "leader", "page"
    )
    members = materialize(members, "members")
    leaders = members.drop("page")
    # Traps have no outgoing links, so a link that starts in one trap cannot enter another.
    external_links = graph.links.join(leaders.toDF("src", "leader"), "src", "left_anti")
    inbound_links = external_links.join(leaders.toDF("dst", "leader"), "dst").select(
        "leader", "n_links"
    )
    traps = (
        members.unionByName(inbound_links, allowMissingColumns=True)
        .groupBy("leader")
        .agg(
            F.min("page").alias("trap"),
            count("page").alias("n_pages"),
            zeroifnull(F.sum("n_links")).alias("n_entering"),
        )
    )
    return lookup(members, traps, "leader").select(
        "page", "trap", "n_pages", "n_entering"
    )
