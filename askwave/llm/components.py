"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from askwave.plans.scratch import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for edges ``a, b``. Each component's smallest node is its label and gets no row.

    In each iteration, a node takes its smallest neighbour as its parent and then points to its grandparent
    (pointer jumping), while its other edges are rewired to the parents. Path lengths halve, so even long
    chains converge quickly. Only min/max aggregations and joins on materialized tables are used, so Spark
    can split the edges of a high-degree node across tasks.
    """
    edges, metrics = materialize_with_metrics(
        _orient_edges(input_edges), "edges", moved=count("*")
    )
    while metrics["moved"]:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        rewired = joined.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("a"),
            coalesce("low_parent", "low").alias("b"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        deduplicated = (
            _orient_edges(rewired, "moved")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, metrics = materialize_with_metrics(
            deduplicated, "edges", moved=count_if("moved")
        )
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _orient_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return edges.filter(col("a") != col("b")).select(*endpoints, *extra_cols)
