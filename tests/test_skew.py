"""Tests that running aggregates that split a hot key across tasks match standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, zeroifnull

from askwave.plans.skew import with_running_aggregates
from askwave.session import clone_session
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with auto-broadcast joins and partition coalescing disabled to simulate large inputs."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, conf)


@pytest.mark.parametrize("by", [["owner"], []], ids=["hot key", "whole table"])
def test_running_aggregates_carry_across_range_partitions(as_if_large, by):
    df = as_if_large.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 = 0 THEN NULL ELSE id % 100 END AS owner",
        "if(id % 1400 = 0 OR id % 14 = 1, id, NULL) AS amount",
    )
    preceding_window = (
        Window.partitionBy(*by).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    amount = col("amount")
    non_monotonic_amount = col("amount") % 997
    expected_df = df.withColumns(
        {
            "total": zeroifnull(F.sum(amount).over(preceding_window)),
            "latest": last(amount, ignorenulls=True).over(preceding_window),
            "peak": F.max(non_monotonic_amount).over(preceding_window),
        }
    )
    actual_df = with_running_aggregates(
        df,
        by,
        ["id"],
        sums={"total": amount},
        lasts={"latest": amount},
        peaks={"peak": non_monotonic_amount},
    )
    assert_same_rows(actual_df, expected_df)
