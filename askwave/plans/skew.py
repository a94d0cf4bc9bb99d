"""Skew-resistant joins, top-k selection and running aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from askwave.plans.scratch import materialize
from askwave.sources.tables import fits_broadcast_threshold

COMMON_KEYS = 30_000


def lookup(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` many-to-one to a per-key aggregate.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle, which an aggregate on the join key does not. Once materialized, the aggregate is either
    small enough to broadcast or is reshuffled, which allows a hot key to be split across tasks.
    """
    return rows.join(materialize(aggregated, "lookup"), on, how)


def join_by_frequency(
    rows: DataFrame, table: DataFrame, on: str, frequency_col: str
) -> DataFrame:
    """Inner join ``rows`` dominated by frequent keys, such as words, to a materialized table with one row per key.

    If the table is too large to broadcast, only its top ``COMMON_KEYS`` keys by ``frequency_col`` are broadcast.
    Rows with those keys are joined map-side, and only the remaining rows are shuffled.
    """
    if fits_broadcast_threshold(table):
        return rows.join(table, on)
    hot_keys = commonest(table, on, frequency_col)
    return rows.join(hot_keys, on).union(
        rows.join(hot_keys, on, "left_anti").join(table, on)
    )


def commonest(table: DataFrame, on: str, frequency_col: str) -> DataFrame:
    """Return the rows for the top ``COMMON_KEYS`` keys by ``frequency_col``, with a broadcast hint."""
    return broadcast(table.orderBy(desc(frequency_col), on).limit(COMMON_KEYS))


def latest_per_key(
    rows: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, nulls lowest. Uses map-side partial aggregation."""
    value_cols = [name for name in rows.columns if name not in by]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    return (
        rows.groupBy(*by).agg(latest_row).select(*by, "_winner.*").select(*rows.columns)
    )


def top_per_key(
    rows: DataFrame, by: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in ``position``.

    Filtering directly on the row number makes Spark keep only ``k`` rows per key in every map
    task, which avoids shuffling all rows of a hot key to one reducer.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= k)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows within each key, excluding the current row.

    ``sums`` defines running totals (0 for the first row), ``lasts`` the last non-null values and
    ``peaks`` running maximums. If ``by`` is empty, the whole table is treated as one group.

    A plain window would sort each key in one task. Instead, the table is range-partitioned into roughly equal
    sizes, the window runs within each range, and aggregates are carried forward for keys that span ranges.
    """
    sums, lasts, peaks = sums or {}, lasts or {}, peaks or {}
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    # Only a range's first key can start in an earlier range, so this has at most one row per shuffle partition.
    carryover = broadcast(
        _aggregate_preceding_ranges(partitioned, by, order, sums, lasts, peaks)
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_earlier.{name}")) for name in (*by, "_range")
    ]
    preceding_rows = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    running_cols = {
        name: zeroifnull(F.sum(value).over(preceding_rows))
        + zeroifnull(col(f"_earlier.{name}"))
        for name, value in sums.items()
    } | {
        name: coalesce(
            last(value, ignorenulls=True).over(preceding_rows), col(f"_earlier.{name}")
        )
        for name, value in lasts.items()
    }
    running_cols |= {
        name: greatest(F.max(value).over(preceding_rows), col(f"_earlier.{name}"))
        for name, value in peaks.items()
    }
    return (
        partitioned.join(carryover, join_conditions, "left")
        .withColumns(running_cols)
        .drop("_range", "_earlier")
    )


def _aggregate_preceding_ranges(
    partitioned: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    lasts: Mapping[str, Column],
    peaks: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each key's preceding ranges into an ``_earlier`` struct, for every range after its first."""
    range_aggregates = partitioned.groupBy(*by, "_range").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in peaks.items()),
        *(
            max_by(value, when(value.isNotNull(), struct(*order))).alias(name)
            for name, value in lasts.items()
        ),
    )
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        range_aggregates.select(
            *by,
            "_range",
            count("*").over(preceding_ranges).alias("_n_earlier"),
            *(F.sum(name).over(preceding_ranges).alias(name) for name in sums),
            *(F.max(name).over(preceding_ranges).alias(name) for name in peaks),
            *(
                last(name, ignorenulls=True).over(preceding_ranges).alias(name)
                for name in lasts
            ),
        )
        .filter(col("_n_earlier") > 0)
        .select(struct("*").alias("_earlier"))
    )


def with_row_index(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 0-based row index per key, without shuffling all rows of a key to a single task."""
    return with_running_aggregates(rows, by, order, sums={name: lit(1)})
