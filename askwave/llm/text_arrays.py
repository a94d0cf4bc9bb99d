"""Vectorized text processing on flat NumPy arrays, which avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askwave.plans.scratch import materialize_result

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
CHUNK_BYTES = 1 << 19
ROW_BITS = 12
MAX_FEATURE_BITS = 32 - ROW_BITS
SPARSE_COLUMNS = "features array<int>, values array<float>"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A tokenized batch: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` has ``counts[j]`` words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class SparseRows(NamedTuple):
    """A sparse matrix: row ``j`` has the next ``sizes[j]`` entries of ``features`` and ``values``, sorted by feature."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray


def materialize_in_small_batches(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``materialize_result`` with the Arrow batch size temporarily limited to ``BATCH_BYTES``.

    Several copies of each batch are held off-heap, where executors have little memory to spare.
    """
    original_batch_bytes = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        return materialize_result(spark, label, compute)
    finally:
        spark.conf.set(BATCH_SETTING, original_batch_bytes)


def map_texts(
    df: DataFrame, compute: Callable[[pa.Array], Sequence], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``columns_ddl``, which ``compute`` returns for each chunk of a batch."""
    passthrough_schema = df.drop("text").schema
    added_schema = StructType.fromDDL(columns_ddl)
    passthrough_cols = passthrough_schema.names
    output_cols = [*passthrough_schema.names, *added_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *compute(chunk["text"])],
                    names=output_cols,
                )

    return df.mapInArrow(map_batches, StructType([*passthrough_schema, *added_schema]))


def sum_partials_by_index(partials: DataFrame, n_rows: int) -> np.ndarray:
    """Sum per-task partials in Spark into a fixed-size matrix indexed by ``place``, with a column per value column."""
    summed = partials.groupBy("place").sum(*partials.drop("place").columns).toArrow()
    totals = np.zeros((n_rows, summed.num_columns - 1))
    totals[summed["place"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in summed.columns[1:]]
    )
    return totals


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows, each with about ``CHUNK_BYTES`` of ``text`` and at most ``2 ** ROW_BITS`` rows."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + (
        CHUNK_BYTES >> ROW_BITS
    )
    for start, end in chunk_ranges(sizes, CHUNK_BYTES):
        yield batch.slice(start, end - start)


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding ``target_size`` by at most its last item."""
    starts = np.flatnonzero(np.diff(group_offsets(sizes) // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group."""
    return np.cumsum(sizes) - sizes


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - group_offsets(sizes), sizes)


def reduce_by_group(
    values: np.ndarray, sizes: np.ndarray, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each group with ``reducer`` (sum by default), returning 0 for empty groups."""
    is_nonempty = sizes > 0
    reduced = reducer.reduceat(values, group_offsets(sizes)[is_nonempty])
    result = np.zeros(len(sizes), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def to_sparse_columns(rows: SparseRows) -> list[pa.ListArray]:
    """Convert sparse rows to Arrow arrays matching ``SPARSE_COLUMNS``."""
    return [
        to_list_array(rows.features, rows.sizes),
        to_list_array(rows.values.astype(np.float32), rows.sizes),
    ]


def to_sparse_rows(table: pa.Table) -> SparseRows:
    """Convert an Arrow table with ``SPARSE_COLUMNS`` to sparse rows."""
    features = table["features"]
    values = table["values"]
    arrays = (
        pc.list_value_length(features),
        pc.list_flatten(features),
        pc.list_flatten(values),
    )
    return SparseRows(*(array.to_numpy() for array in arrays))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text has no words."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    prefixed = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), space
    )
    offsets = np.frombuffer(prefixed.buffers()[1], np.int64, len(prefixed) + 1)
    # Pad with spaces to terminate the last word and allow an eight-byte read from any position.
    data = np.concatenate(
        [
            np.frombuffer(prefixed.buffers()[2], np.uint8, offsets[-1]),
            np.full(8, 0x20, np.uint8),
        ]
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedTexts(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    uint64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[starts] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(blocks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = words.ends - words.starts
    hashes = hash_blocks(words.starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    byte_offsets = 8 * ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            words.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        ),
    )
    return hashes


def hash_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all ``width``-word windows and the count per text. A shorter, non-empty text has one window."""
    starts = group_offsets(counts + width)
    padded = np.zeros(len(hashes) + (len(counts) + 1) * width, np.uint64)
    padded[ranges(starts, counts)] = hashes
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += padded[shift : shift - width]
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    return mix64(combined[ranges(starts, sizes)]), sizes


def count_features(
    n_rows: int, bits: int, *feature_groups: tuple[np.ndarray, np.ndarray]
) -> SparseRows:
    """Count hashed features in ``2 ** bits`` columns. Each group holds a row index and a 32-bit hash per occurrence."""
    if bits > MAX_FEATURE_BITS:
        raise ValueError(f"features have at most {MAX_FEATURE_BITS} bits")
    keys = np.concatenate(
        [(rows << bits) | (hashes >> (32 - bits)) for rows, hashes in feature_groups],
        dtype=np.uint32,
    )
    keys, counts = np.unique(keys, return_counts=True)
    row_offsets = np.searchsorted(keys, np.arange(n_rows, dtype=np.uint32) << bits)
    return SparseRows(
        np.diff(row_offsets, append=len(keys)),
        (keys & ((1 << bits) - 1)).view(np.int32),
        counts,
    )
