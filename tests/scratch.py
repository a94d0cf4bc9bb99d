"""Helpers for measuring the scratch tables and shuffle files that a computation leaves on disk."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from askwave.plans.scratch import new_scratch_path, scratch_scope
from tests.compare import collect_rows


def collect_with_scratch_row_count(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list[dict], int]:
    """Return the rows from ``build_df`` and the total row count of the scratch tables it leaves on disk."""
    with scratch_scope(spark):
        rows = collect_rows(build_df())
        scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
        return rows, sum(
            pq.read_metadata(file).num_rows
            for file in scratch_dir.rglob("part-*.parquet")
        )


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file in a local Spark session."""
    sizes = {}
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    for file in (
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).rglob("shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def get_new_shuffle_bytes(spark: SparkSession, baseline: dict[Path, int]) -> int:
    """Return the total size in bytes of the shuffle files not present in ``baseline``."""
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in baseline
    )


def measure_shuffle_bytes(spark: SparkSession, df: DataFrame) -> int:
    """Collect ``df`` and return the number of shuffle bytes written."""
    baseline = get_shuffle_file_sizes(spark)
    df.collect()
    return get_new_shuffle_bytes(spark, baseline)


@contextmanager
def no_shuffle_left(spark: SparkSession) -> Iterator[None]:
    """Assert that the block's shuffle files are cleaned up, polling because Spark removes them asynchronously."""
    baseline = get_shuffle_file_sizes(spark)
    yield
    deadline = time.monotonic() + 5
    while get_new_shuffle_bytes(spark, baseline) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_new_shuffle_bytes(spark, baseline) == 0
