"""An append-only table of numbered batches with atomic, idempotent writes."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askwave.sources.storage import StoragePath


@dataclass(frozen=True)
class BatchLog:
    """Batches stored as plain files under ``<path>/batch=<batch_id>``, readable by any tool.

    Each batch is written to a hidden staging directory and then renamed, so readers never see a
    partial write. A committed batch that is replayed after a restart is skipped.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def next_number(self) -> int:
        names = StoragePath(self.spark, self.path).children()
        return 1 + max(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ),
            default=-1,
        )

    def add(self, batch_id: int, df: DataFrame) -> None:
        if self.has(batch_id):
            # Force evaluation: a stateful stream only commits state for batches that have been computed.
            df.write.format("noop").mode("append").save()
            return
        staging_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        df.select(*self._columns()).write.format(self.format).save(staging_path)
        StoragePath(self.spark, staging_path).rename(self._batch(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches, or return an empty DataFrame if there are none."""
        paths = [self.path] if StoragePath(self.spark, self.path).exists() else []
        return (
            self.spark.read.schema(self.schema)
            .format(self.format)
            .load(paths)
            .select(*self._columns())
        )

    def _batch(self, batch_id: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/batch={batch_id}")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()
