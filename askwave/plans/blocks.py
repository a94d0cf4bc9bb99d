"""Blockwise all-pairs comparison of two large tables, without shuffling individual row pairs.

Each side is written once, as one compressed row per block. The blocks are shuffled into a grid of tiles,
one task per tile, using the smallest grid that the core count and task memory allow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from askwave.sources.tables import get_input_size_bytes

# Approximate size limit for each side of a tile.
TILE_BYTES = 96 << 20
TILES_PER_CORE = 3

BLOCKS_SCHEMA = "number int, block binary"


def pack_into_blocks(
    rows: DataFrame, key: str, n_blocks: int, dictionary_cols: Sequence[str] = ()
) -> DataFrame:
    """Hash-partition rows by ``key`` into ``number, block`` rows. Each block is an Arrow stream sorted by ``key``.

    ``dictionary_cols`` lists array columns with repeated values, which are dictionary-encoded within each block.
    """

    def pack_block(group: pa.Table) -> pa.Table:
        table = group.drop_columns("number").sort_by(key)
        for name in dictionary_cols:
            list_array = table[name].combine_chunks()
            list_array = pa.ListArray.from_arrays(
                list_array.offsets,
                list_array.values.dictionary_encode(),
                mask=list_array.is_null(),
            )
            table = table.set_column(table.column_names.index(name), name, list_array)
        return _serialize_block(group["number"][:1], table)

    return _group_by_block(
        _assign_block_numbers(rows, key, n_blocks), n_blocks
    ).applyInArrow(pack_block, BLOCKS_SCHEMA)


def left_join_blocks(
    blocks: DataFrame, rows: DataFrame, key: str, n_blocks: int
) -> DataFrame:
    """Left join ``pack_into_blocks`` output to ``rows`` with a unique ``key``. Blocks are shuffled compressed."""

    def join_block(packed: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(packed):
            return packed
        table = _deserialize_block(packed["block"][0].as_buffer())
        matched_rows = right_rows.drop_columns([key, "number"]).take(
            pc.index_in(table[key], right_rows[key].combine_chunks())
        )
        for name in matched_rows.column_names:
            table = table.append_column(name, matched_rows[name])
        return _serialize_block(packed["number"], table)

    cogrouped = _group_by_block(blocks, n_blocks).cogroup(
        _group_by_block(_assign_block_numbers(rows, key, n_blocks), n_blocks)
    )
    return cogrouped.applyInArrow(join_block, BLOCKS_SCHEMA)


def compare_blocks(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], Iterable[pa.Table]],
    schema: str,
    tiles_per_core: int = TILES_PER_CORE,
) -> DataFrame:
    """Return the rows ``compare`` yields for every block pair from two materialized ``pack_into_blocks`` tables.

    More tiles improve load balancing; fewer tiles reduce block replication.
    """

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_side = [], []
        for batch in batches:
            for side, block in zip(batch["side"].to_pylist(), batch["block"]):
                blocks_by_side[side].append(block.as_buffer())
        for right_block in map(_deserialize_block, blocks_by_side[1]):
            for block in map(_deserialize_block, blocks_by_side[0]):
                for result in compare(block, right_block):
                    yield from result.to_batches()

    height, width = _compute_grid_shape(left, right, tiles_per_core)
    row_tile_ids = f"sequence(number % {height} * {width}, number % {height} * {width} + {width - 1})"
    column_tile_ids = f"sequence(number % {width}, {height * width - 1}, {width})"
    tiled = left.selectExpr(f"explode({row_tile_ids}) AS tile", "0 AS side", "block")
    tiled = tiled.union(right.selectExpr(f"explode({column_tile_ids})", "1", "block"))
    return tiled.repartitionById(height * width, "tile").mapInArrow(
        compare_tile, schema
    )


def _assign_block_numbers(rows: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return rows.withColumn("number", pmod(xxhash64(key), lit(n_blocks)).cast("int"))


def _group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    return rows.repartitionById(n_blocks, "number").groupBy("number")


def _serialize_block(block_number: pa.ChunkedArray, table: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table.combine_chunks())
    return pa.table({"number": block_number, "block": [sink.getvalue().to_pybytes()]})


def _deserialize_block(block: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _compute_grid_shape(
    left: DataFrame, right: DataFrame, tiles_per_core: int
) -> list[int]:
    """Return each side's split count. While cores would be idle, add a split to the side with the larger splits."""
    side_flags = left.selectExpr("true AS is_left").union(right.selectExpr("false"))
    block_counts = side_flags.selectExpr(
        "count_if(is_left)", "count_if(NOT is_left)"
    ).first()
    sizes = get_input_size_bytes(left), get_input_size_bytes(right)
    n_splits = [
        max(1, min(count, math.ceil(size / TILE_BYTES)))
        for count, size in zip(block_counts, sizes)
    ]
    while math.prod(n_splits) < min(
        math.prod(block_counts),
        tiles_per_core * left.sparkSession.sparkContext.defaultParallelism,
    ):
        n_splits[
            max(
                (0, 1),
                key=lambda side: (
                    n_splits[side] < block_counts[side],
                    sizes[side] / n_splits[side],
                ),
            )
        ] += 1
    return n_splits
