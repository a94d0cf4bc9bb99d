"""Partitioning and caching for iterative algorithms that propagate values along the links of a graph.

The links are partitioned by source once and cached. Each iteration ends with an aggregation by destination,
which leaves its output partitioned for the next join. An iteration therefore costs one shuffle, and
map-side partial aggregation prevents skew from pages with a very high in-degree.

Several iterations are planned as one job and the result is materialized. This truncates the lineage, so the
job's shuffle files are freed when it ends. The cache is rebuilt from the stored graph if an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
)

from askwave.plans.parallel import compute_task_count
from askwave.session import SHUFFLE_CLEANUP_SETTINGS, clone_session
from askwave.sources.versions import Version

LEAST_LINKS_PER_TASK = 25_000
MOST_LINKS_PER_TASK = 2_000_000

# Iterations use a static plan. Re-optimizing at every shuffle would cost more than it saves, and
# filters inferred for one consumer of an iteration would prevent exchange reuse by the others.
LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
    "spark.sql.exchange.reuse": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    # A task has more nodes than fit in the aggregate's small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.subexpressionElimination.enabled": "false",
    # Rendering the full plan for many iterations takes about as long as running it.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.debug.maxToStringFields": "3",
}


@dataclass(frozen=True)
class LinkLoop:
    """Cached links in a dedicated session. State DataFrames must use this session and have a ``node`` column."""

    spark: SparkSession
    links: DataFrame
    hubs: DataFrame | None

    def follow(self, state: DataFrame) -> DataFrame:
        """Join each state row to its node's outgoing links, adding each link's ``dst`` and ``share``."""
        join_conditions = [col("node") == col("src")]
        if self.hubs is not None:
            slice_ids = sequence(lit(0), coalesce("n_slices", lit(1)) - 1)
            state = state.join(self.hubs, "node", "left").withColumn(
                "node_slice", explode(slice_ids)
            )
            join_conditions.append(col("node_slice") == col("slice"))
        return state.hint("shuffle_hash").join(self.links, join_conditions)


@contextmanager
def link_loop(graph: Version, with_stays: bool = False) -> Iterator[LinkLoop]:
    """Partition and cache a stored graph's links for iteration, and unpersist them on exit.

    A *hub* is a page whose out-degree exceeds half the average number of links per task. Its links are salted
    into slices, and its state row is replicated to each slice. There are fewer than two hubs per task.
    ``with_stays`` adds a self-loop with a null share to every page, so an iteration can carry the
    page's own values forward without reading the state a second time.
    """
    n_links = graph.facts["n_links"]
    n_tasks = compute_task_count(
        graph.spark, n_links, LEAST_LINKS_PER_TASK, MOST_LINKS_PER_TASK
    )
    spark = clone_session(
        graph.spark,
        LOOP_SETTINGS
        | SHUFFLE_CLEANUP_SETTINGS
        | {"spark.sql.shuffle.partitions": str(n_tasks)},
    )
    graph = graph.in_session(spark)
    links = graph.read("links").select("src", "dst", "share")
    hubs = None
    partition_keys = ["src"]
    if with_stays:
        links = links.union(graph.read("pages").select("node", "node", lit(None)))

    slice_size = math.ceil(n_links / (2 * n_tasks))
    if n_tasks > 1 and graph.facts["max_fan_out"] > slice_size:
        n_slices = ceil(col("fan_out") / slice_size).cast("int").alias("n_slices")
        hubs = broadcast(
            graph.read("pages")
            .filter(col("fan_out") > slice_size)
            .select("node", n_slices)
        )
        slice_id = pmod(F.hash("dst"), coalesce("n_slices", lit(1))).alias("slice")
        links = links.join(hubs, col("src") == col("node"), "left").select(
            *links.columns, slice_id
        )
        partition_keys.append("slice")

    links = links.repartition(n_tasks, *partition_keys).persist()
    try:
        yield LinkLoop(spark, links, hubs)
    finally:
        links.unpersist()


def unroll(
    state: DataFrame, update_state: Callable[[DataFrame], DataFrame], steps: range
) -> DataFrame:
    """Union the states after each of ``steps``, tagged with a ``step`` column. Each state is computed once."""
    history = []
    for step in steps:
        state = update_state(state)
        history.append(state.withColumn("step", lit(step)))
    return reduce(DataFrame.union, history)
