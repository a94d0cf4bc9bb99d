"""Build the link graph: its vertices, degrees and numeric node ids.

Duplicate edges are aggregated first, so a link repeated a billion times is one row downstream. In
this module *edges* are rows ``src, dst`` and *links* are distinct rows ``src, dst, n_links``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from askwave.plans.scratch import materialize, new_scratch_path
from askwave.plans.skew import lookup
from askwave.sources.versions import Version, find_latest_version, new_version


def count_links(edges: DataFrame) -> DataFrame:
    """Aggregate edges with non-null endpoints into links, counting duplicates and self-links."""
    return (
        edges.dropna(subset=["src", "dst"])
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_links"))
    )


def degrees(links: DataFrame) -> DataFrame:
    """Return ``page, out_degree, in_degree``, counting duplicates, and ``fan_out``, the number of distinct targets."""
    zero = lit(0).cast("bigint")
    outgoing = struct(
        col("src").alias("page"), col("n_links").alias("n_out"), zero.alias("n_in")
    )
    incoming = struct(
        col("dst").alias("page"), zero.alias("n_out"), col("n_links").alias("n_in")
    )
    return (
        links.select(inline(array(outgoing, incoming)))
        .groupBy("page")
        .agg(
            F.sum("n_out").alias("out_degree"),
            F.sum("n_in").alias("in_degree"),
            count_if(col("n_out") > 0).alias("fan_out"),
        )
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return every distinct ``page`` that is an endpoint of an edge."""
    return (
        edges.dropna(subset=["src", "dst"])
        .select(explode(array("src", "dst")).alias("page"))
        .distinct()
    )


def build_adjacency_list(edges: DataFrame) -> DataFrame:
    """Return ``page, outlinks, out_degree, in_degree``, with the targets sorted and duplicates kept.

    Intended for export: a page's list is a single array of unbounded size. Ranking never builds such lists.
    """
    links = materialize(count_links(edges), "links")
    targets = sort_array(collect_list(struct("dst", "n_links")))
    repeated_targets = flatten(
        transform(
            targets, lambda link: array_repeat(link.dst, link.n_links.cast("int"))
        )
    )
    adjacency = links.groupBy(col("src").alias("page")).agg(
        repeated_targets.alias("outlinks")
    )
    outlinks = coalesce("outlinks", array().cast("array<string>")).alias("outlinks")
    return (
        degrees(links)
        .join(adjacency, "page", "left")
        .select("page", outlinks, "out_degree", "in_degree")
    )


def summarize(edges: DataFrame) -> DataFrame:
    """Return one row of size, dangling-page and degree statistics; ``n_ignored`` counts rows with a null endpoint."""
    edge_counts = materialize(
        edges.groupBy("src", "dst").agg(F.count("*").alias("n_links")), "links"
    )
    is_edge = isnotnull("src") & isnotnull("dst")
    link_stats = edge_counts.agg(
        F.sum(when(is_edge, col("n_links"))).alias("n_edges"),
        count_if(is_edge).alias("n_distinct_edges"),
        F.sum(when(col("src") == col("dst"), col("n_links"))).alias("n_self_links"),
        F.sum(when(~is_edge, col("n_links"))).alias("n_ignored"),
    )
    page_stats = degrees(edge_counts.filter(is_edge)).agg(
        F.count("*").alias("n_pages"),
        count_if(col("out_degree") == 0).alias("n_dangling"),
        count_if(col("in_degree") == 0).alias("n_unlinked"),
        F.max("out_degree").alias("max_out_degree"),
        F.max("in_degree").alias("max_in_degree"),
    )
    output_cols = [
        "n_pages",
        *link_stats.columns[:-1],
        *page_stats.columns[1:],
        "n_ignored",
    ]
    stats = link_stats.unionByName(page_stats, allowMissingColumns=True)
    return stats.agg(*(zeroifnull(F.max(name)).alias(name) for name in output_cols))


def with_transition_probabilities(links: DataFrame) -> DataFrame:
    """Add ``share``, the transition probability: the fraction of its source's rank that a link passes on.

    The result is materialized, since Spark would not split a skewed partition if a second join on ``src``
    followed directly.
    """
    out_degrees = links.groupBy("src").agg(F.sum("n_links").alias("out_degree"))
    transitions = lookup(links, out_degrees, "src").withColumn(
        "share", col("n_links") / col("out_degree")
    )
    return materialize(transitions.drop("out_degree"), "shares")


def fingerprint(edges: DataFrame) -> str:
    """Return a short, order-independent fingerprint of the edges."""
    count, checksum = edges.agg(
        F.count("*"), F.sum(xxhash64("src", "dst").cast("decimal(38)"))
    ).first()
    return f"{count}-{int(checksum or 0) % 2**64:016x}"


@dataclass(frozen=True)
class LinkGraph:
    """A stored graph with numeric node ids, so that iterative algorithms shuffle integers instead of URLs."""

    stored: Version

    @property
    def spark(self) -> SparkSession:
        return self.stored.spark

    @property
    def pages(self) -> DataFrame:
        """The vertex table: ``node, page, out_degree, in_degree, fan_out``."""
        return self.stored.read("pages")

    @property
    def links(self) -> DataFrame:
        """The link table: ``src, dst, n_links, share``, with node ids as endpoints."""
        return self.stored.read("links")

    @property
    def size(self) -> dict[str, int]:
        """Size metrics: ``n_pages``, ``n_edges`` (with duplicates), ``n_links`` (distinct) and ``max_fan_out``."""
        return self.stored.facts


def build_graph(edges: DataFrame, path: str | None = None) -> LinkGraph:
    """Assign node ids and store the graph, or reuse the one that an earlier run stored under ``path``."""
    spark = edges.sparkSession
    path = path or new_scratch_path(spark, "graph")
    if existing_version := find_latest_version(spark, path):
        return LinkGraph(existing_version)

    links = materialize(count_links(edges), "links")
    observation = Observation()
    nodes = degrees(links).select(monotonically_increasing_id().alias("node"), "*")
    observed_nodes = nodes.observe(
        observation,
        F.count("*").alias("n_pages"),
        zeroifnull(F.sum("out_degree")).alias("n_edges"),
        zeroifnull(F.sum("fan_out")).alias("n_links"),
        zeroifnull(F.max("fan_out")).alias("max_fan_out"),
    )
    with new_version(spark, path) as version:
        # Node ids are read only from the written table, so a retried task cannot change them.
        pages = version.write("pages", observed_nodes)
        sources = pages.select(
            col("page").alias("src"), col("node").alias("src_node"), "out_degree"
        )
        targets = pages.select(col("page").alias("dst"), col("node").alias("dst_node"))
        transition_prob = (col("n_links") / col("out_degree")).alias("share")
        joined = links.join(sources, "src", "left").join(targets, "dst", "left")
        node_links = joined.select(
            col("src_node").alias("src"),
            col("dst_node").alias("dst"),
            "n_links",
            transition_prob,
        )
        version.write("links", node_links)
        version.facts.update(observation.get)
    return LinkGraph(version)
