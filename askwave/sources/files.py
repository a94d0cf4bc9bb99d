"""List, read and write whole files on the executors, with one row per file.

Spark's built-in file scan skips empty files and names that start with a dot or an underscore, and fails on
names containing a colon. CSV inputs and recordings can have any name, so tasks use Arrow's file systems.
"""

from __future__ import annotations

import posixpath
import re
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, zeroifnull

from askwave.plans.parallel import compute_task_count
from askwave.plans.scratch import materialize_with_metrics
from askwave.sources.storage import StoragePath

# After listing this many entries, a task returns its unvisited directories to be redistributed.
ENTRIES_PER_TASK = 10_000
# Opening a file costs about as much as reading this many bytes.
OPENING_BYTES = 1 << 16
LEAST_BYTES_PER_TASK = 1 << 21
MOST_BYTES_PER_TASK = 1 << 28
BATCH_BYTES = 1 << 24


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``folder`` into ``path, content`` rows with relative paths. Fails if it is missing."""
    location = StoragePath(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"{location.qualified()} does not exist")
    files, n_bytes = _list_files(spark, location.uri())
    n_tasks = compute_task_count(
        spark, n_bytes, LEAST_BYTES_PER_TASK, MOST_BYTES_PER_TASK
    )
    return files.repartition(n_tasks, "path").mapInArrow(
        partial(_read_partition, location.uri()), "path string, content binary"
    )


def write_files(
    files: DataFrame, folder: str, name: str = "path", content: str = "content"
) -> DataFrame:
    """Return the rows without ``content``; evaluating them writes each row's content to ``folder/name``.

    Each file is staged in ``<folder>.drafts`` and then moved into place, so readers never see a partial
    file, and task retries and reruns are idempotent. No file is written for null content.
    """
    location = StoragePath(files.sparkSession, folder)
    location.make_folder()
    StoragePath(files.sparkSession, f"{location.qualified()}.drafts").make_folder()
    return files.mapInArrow(
        partial(_write_partition, location.uri(), name, content),
        files.drop(content).schema,
    )


def _list_files(spark: SparkSession, uri: str) -> tuple[DataFrame, int]:
    """Return every file's ``path`` and the estimated total read cost in bytes. Each directory is listed once."""
    is_dir = isnull("size")
    pending_dirs = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    listings = []
    n_bytes = 0
    while True:
        entries, metrics = materialize_with_metrics(
            pending_dirs.mapInArrow(
                partial(_list_partition, uri, ENTRIES_PER_TASK),
                "path string, size bigint",
            ),
            "listing",
            n_folders=count_if(is_dir),
            n_bytes=zeroifnull(F.sum(col("size") + OPENING_BYTES)),
        )
        listings.append(entries.filter(~is_dir).select("path"))
        n_bytes += metrics["n_bytes"]
        if not metrics["n_folders"]:
            return reduce(DataFrame.union, listings), n_bytes
        n_tasks = compute_task_count(spark, metrics["n_folders"], 1, ENTRIES_PER_TASK)
        pending_dirs = (
            entries.filter(is_dir).select("path").repartition(n_tasks, "path")
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for ``uri``, mapping Hadoop's s3a and s3n schemes to s3."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _list_partition(
    uri: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files breadth-first until ``budget`` is exhausted, then yield unvisited directories with a null size."""
    filesystem, root = _resolve_filesystem(uri)
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})
    pending = deque(path for batch in batches for path in batch["path"].to_pylist())
    while pending and budget > 0:
        folder = pending.popleft()
        entries = filesystem.get_file_info(
            fs.FileSelector(posixpath.join(root, folder))
        )
        budget -= len(entries) + 1
        pending.extend(
            posixpath.join(folder, info.base_name)
            for info in entries
            if info.type == fs.FileType.Directory
        )
        file_sizes = {
            posixpath.join(folder, info.base_name): info.size
            for info in entries
            if info.is_file
        }
        yield pa.record_batch([list(file_sizes), list(file_sizes.values())], schema)
    yield pa.record_batch([list(pending), [None] * len(pending)], schema)


def _read_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    buffer, n_bytes = {}, 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with filesystem.open_input_file(posixpath.join(root, path)) as file:
            buffer[path] = file.read()
        n_bytes += len(buffer[path]) + OPENING_BYTES
        if n_bytes >= BATCH_BYTES:
            yield pa.record_batch(
                {"path": list(buffer), "content": list(buffer.values())}
            )
            buffer, n_bytes = {}, 0
    if buffer:
        yield pa.record_batch({"path": list(buffer), "content": list(buffer.values())})


def _write_partition(
    uri: str, name: str, content: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(uri)
    staging_path = f"{root}.drafts/{TaskContext.get().taskAttemptId()}"
    created_dirs = {root}
    for batch in batches:
        for relative_path, data in zip(batch[name].to_pylist(), batch[content]):
            if not data.is_valid:
                continue
            target_path = posixpath.normpath(posixpath.join(root, relative_path))
            if not target_path.startswith(f"{root}/"):
                raise ValueError(f"the file name {relative_path!r} leads out of {uri}")
            if (parent := posixpath.dirname(target_path)) not in created_dirs:
                filesystem.create_dir(parent)
                created_dirs.add(parent)
            with filesystem.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.write(data.as_buffer())
            filesystem.move(staging_path, target_path)
        yield batch.drop_columns([content])
