"""A persistent table with one row per key that supports upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from askwave.plans.scratch import materialize_with_metrics
from askwave.plans.skew import latest_per_key
from askwave.sources.versions import (
    Version,
    get_current_version,
    find_latest_version,
    new_version,
)

# Compact the newest segments once there are this many and the oldest of them is no larger than the rest combined.
COMPACTION_SEGMENTS = 8
# Number of recent snapshots to retain, since readers may still be using them.
RETAINED_STATES = 10


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of Parquet segments. Merges append a segment of changes; reads deduplicate by key.

    Each segment is written to a new version whose manifest lists all active segments, so merges are
    atomic and idempotent. A segment is only compacted with newer segments that total at least its
    size, so each row is rewritten a logarithmic number of times.

    For duplicate keys, the row with the highest ``order`` is kept, with ties broken by the latest merge.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    order: Sequence[str] = ()
    options: dict[str, str] = field(default_factory=dict)
    _written: list[Version] = field(default_factory=list, init=False, repr=False)

    def exists(self) -> bool:
        return find_latest_version(self.spark, self.path) is not None

    def read(self) -> DataFrame:
        version = get_current_version(self.spark, self.path)
        segments = version.facts["segments"]
        df = self._scan(version, segments)
        return (self._winners(df) if len(segments) > 1 else df).drop("_merge")

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys`` on its only column, which must be immutable for each table key.

        Only matching rows are shuffled, and a min/max filter lets the scan skip row groups outside their range.
        """
        (join_key,) = keys.columns
        keys, bounds = materialize_with_metrics(
            keys.distinct(), "keys", low=F.min(join_key), high=F.max(join_key)
        )
        version = get_current_version(self.spark, self.path)
        df = self._scan(version, version.facts["segments"]).filter(
            col(join_key).between(bounds["low"], bounds["high"])
        )
        return self._winners(df.join(keys, join_key, "left_semi")).drop("_merge")

    def merge(self, changes: DataFrame) -> None:
        """Upsert rows by key, creating the table if it does not exist."""
        current = find_latest_version(self.spark, self.path)
        segments, merge_id = (
            (current.facts["segments"], current.facts["merges"] + 1)
            if current
            else ({}, 1)
        )
        version = self._add(
            changes.withColumn("_merge", lit(merge_id)), segments, merge_id
        )

        names = list(version.facts["segments"])
        sizes = list(version.facts["segments"].values())
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(sizes) - compact_from >= COMPACTION_SEGMENTS:
            self._add(
                self._scan(version, names[compact_from:]),
                dict(zip(names[:compact_from], sizes)),
                merge_id,
            )
        self._drop_superseded()

    def _add(self, df: DataFrame, segments: dict[str, int], merge_id: int) -> Version:
        """Commit a snapshot with the existing ``segments`` (name to row count) plus a new segment for ``df``."""
        observation = Observation()
        sorted_df = (
            self._winners(df)
            .sortWithinPartitions(*self.key)
            .observe(observation, count("*").alias("n"))
        )
        with new_version(self.spark, self.path) as version:
            version.write("rows", sorted_df, options=self.options)
            new_segment = (
                {basename(version.folder): observation.get["n"]}
                if observation.get["n"]
                else {}
            )
            version.facts.update(segments=segments | new_segment, merges=merge_id)
        self._written.append(version)
        return version

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, [*self.order, "_merge"])

    def _drop_superseded(self) -> None:
        """Delete versions written by this instance that no retained snapshot references."""
        live_segments = {
            name
            for version in self._written[-RETAINED_STATES:]
            for name in version.facts["segments"]
        }
        for version in self._written[:-RETAINED_STATES]:
            if basename(version.folder) not in live_segments:
                version.created.remove()
                self._written.remove(version)

    def _scan(self, version: Version, segments: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{name}/rows" for name in segments]
        return self.spark.read.schema(version.schema("rows")).parquet(*paths)
