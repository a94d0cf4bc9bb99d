"""Assign rows to shards using a Maglev consistent hashing lookup table (Eisenbud et al., 2016).

Slot counts differ by at most one between shards. Adding or removing a shard moves little more than
that shard's own rows, so resharding leaves most of a dataset's files unchanged.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22


def build_maglev_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. Shards claim their next preferred free slot in round-robin order.

    For a given size, the table depends only on the set of shards. Using 100 slots per shard keeps
    shard loads within 1% of each other.
    """
    shard_ids = sorted(set(shards))
    if not 0 < len(shard_ids) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"there must be a shard, a slot for each shard, and at most {MAX_TABLE_SIZE} slots"
        )
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be prime, and {size} is not")
    preferences = {shard: _slot_permutation(shard, size) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def create_lookup_table(
    spark: SparkSession, shards: Sequence[int], size: int = TABLE_SIZE
) -> DataFrame:
    """Return the Maglev table as a ``slot, shard`` DataFrame, sent to the JVM as a single literal."""
    shards_by_slot = split(
        lit(",".join(map(str, build_maglev_table(shards, size)))), ","
    ).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(shards_by_slot).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key_col: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``shard`` column using one hash and one broadcast lookup per row, without a shuffle.

    Rows with the same key go to the same shard, as do all rows with a null key.
    """
    lookup_table = broadcast(create_lookup_table(df.sparkSession, shards, size))
    slot = pmod(xxhash64(col(key_col).cast("string")), lit(size)).cast("int")
    columns = [
        col("row")[name].alias(name) for name in df.columns if name.lower() != "shard"
    ]
    return (
        df.select(slot.alias("slot"), struct("*").alias("row"))
        .join(lookup_table, "slot")
        .select(*columns, "shard")
    )


def group_by_shard(df: DataFrame) -> DataFrame:
    """Rebalance partitions by ``shard``. Spark splits a large shard across multiple tasks."""
    return df.hint("rebalance", "shard")


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path``; return ``shard, file, n_rows, n_bytes``."""
    group_by_shard(df).write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
    written = df.sparkSession.read.schema("shard int").parquet(path)
    files = written.groupBy("shard", col("_metadata.file_name").alias("file"))
    return files.agg(
        F.count("*").alias("n_rows"), F.max("_metadata.file_size").alias("n_bytes")
    )


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. Any stride visits every slot because the size is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return (slot % size for slot in count(offset, stride))
