"""Tests that a hot key with a third of the rows is split across tasks, even without the project's Spark config.

The workload runs in a separate process so that its event log can be used to check per-task shuffle reads.
"""

import json
import multiprocessing
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from askwave.operators import graph, rank_steps
from askwave.operators.recordings import assemble_recordings

N_ROWS = 90_000
# Spark defaults, with size thresholds scaled down to match the test data.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def run_on_hot_keys(folder: Path) -> None:
    dir_settings = {
        "spark.eventLog.dir": str(folder),
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    spark = (
        SparkSession.builder.master("local[4]")
        .config(map=SETTINGS | dir_settings)
        .getOrCreate()
    )
    skewed_df = spark.range(N_ROWS, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 10) AS key"
    )
    packets_df = skewed_df.selectExpr(
        "key AS recording_id", "id AS seq", "timestamp(id) AS ts", "'mic' AS sender"
    )
    packets_df = packets_df.selectExpr("*", "binary(space(500)) AS payload")
    edges_df = skewed_df.selectExpr("string(key) AS src", "string(id) AS dst")
    ranks_df = spark.range(-1, N_ROWS, numPartitions=12).selectExpr(
        "string(id) AS page", "1D AS rank"
    )

    links_df = graph.with_transition_probabilities(graph.count_links(edges_df))
    flows_df = rank_steps.compute_link_flows(ranks_df, links_df)
    residuals_df = rank_steps.compute_residuals(ranks_df, links_df, "-1", 0.85)
    for result_df in (assemble_recordings(packets_df), flows_df, residuals_df):
        result_df.write.format("noop").mode("append").save()
    spark.stop()


@pytest.mark.spark
def test_skewed_recording_and_hub_are_split_across_tasks(tmp_path):
    process = multiprocessing.get_context("spawn").Process(
        target=run_on_hot_keys, args=(tmp_path,)
    )
    process.start()
    process.join()
    assert process.exitcode == 0

    events = map(json.loads, next(tmp_path.glob("local-*")).read_text().splitlines())
    metrics = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    rows_read = [task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics]
    assert 0 < max(rows_read) < 0.7 * N_ROWS / 3
