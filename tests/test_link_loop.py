"""Tests that the link loop releases each iteration's shuffle files once they are no longer needed."""

import time

from askwave.operators.graph import build_graph
from askwave.plans.link_loop import link_loop
from askwave.plans.scratch import materialize
from tests.scratch import get_shuffle_file_sizes, get_new_shuffle_bytes


def test_releases_shuffle_files_of_materialized_iterations(spark):
    graph = build_graph(
        spark.range(60_000).selectExpr(
            "string(id % 5000) AS src", "string(id div 12) AS dst"
        )
    )
    with link_loop(graph.stored) as loop:
        assert loop.links.count() == 60_000
        state_df, initial_file_sizes = graph.stored.in_session(loop.spark).read(
            "pages"
        ).select("node"), get_shuffle_file_sizes(spark)
        for _ in range(3):
            state_df = loop.follow(state_df).selectExpr("dst AS node").distinct()
        assert len(materialize(state_df, "state").collect()) == 5_000

        deadline = time.monotonic() + 5
        while (
            get_new_shuffle_bytes(spark, initial_file_sizes)
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert get_new_shuffle_bytes(spark, initial_file_sizes) == 0
