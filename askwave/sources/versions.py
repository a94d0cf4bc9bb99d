"""Versioned results with atomic commits.

Each run writes a new directory ``<path>/v<number>`` and commits it by writing the manifest last. Readers
use the highest version with a manifest, so an interrupted run leaves the previous result intact and a job
can read the result it is about to replace. Old versions are left to the storage retention policy.
Concurrent writes to the same path are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askwave.sources.storage import OwnedDirectory, StoragePath

MANIFEST_FILE_NAME = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A directory of named Parquet tables, with metadata in ``facts``. ``created`` is set if this run created it."""

    spark: SparkSession
    folder: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    created: OwnedDirectory | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a table to this version and return a DataFrame that reads it back."""
        df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            self.path(name)
        )
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "bytes": self._location(name).size(),
        }
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def in_session(self, spark: SparkSession) -> Version:
        """Return a copy of this version bound to another session."""
        return replace(self, spark=spark)

    def require_intact(self, *names: str) -> None:
        """Raise if any named table is missing or its size differs from the size recorded at write time."""
        for name in names:
            location = self._location(name)
            if (
                name not in self.tables
                or not location.exists()
                or location.size() != self.tables[name]["bytes"]
            ):
                raise FileNotFoundError(f"{self.path(name)} is missing or incomplete")

    def _location(self, name: str) -> StoragePath:
        return StoragePath(self.spark, self.path(name))


def find_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version under ``path``, or ``None`` if there is none."""
    for number in sorted(_list_version_numbers(spark, path), reverse=True):
        manifest = StoragePath(
            spark, f"{_get_version_path(path, number)}/{MANIFEST_FILE_NAME}"
        )
        if manifest.exists():
            return Version(
                spark,
                _get_version_path(path, number),
                **json.loads(manifest.read_text()),
            )
    return None


def get_current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    version = find_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished result under {path}")
    return version


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield an empty version and commit it as the current version if the block exits without an error."""
    version_path = _get_version_path(
        path, max(_list_version_numbers(spark, path), default=0) + 1
    )
    version = Version(spark, version_path, created=OwnedDirectory(spark, version_path))
    yield version
    staged_manifest = StoragePath(spark, version.path(f"{MANIFEST_FILE_NAME}.draft"))
    staged_manifest.write_text(
        json.dumps({"tables": version.tables, "facts": version.facts})
    )
    staged_manifest.rename(StoragePath(spark, version.path(MANIFEST_FILE_NAME)))


def publish(
    df: DataFrame, path: str, name: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Commit ``df`` as a new single-table version under ``path`` and read it back, using ``read_session`` if given."""
    with new_version(read_session or df.sparkSession, path) as version:
        return version.write(name, df)


def _get_version_path(path: str, number: int) -> str:
    return f"{path}/v{number:06d}"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name[1:])
        for name in StoragePath(spark, path).children()
        if re.fullmatch(r"v\d+", name)
    ]
