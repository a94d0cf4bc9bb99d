"""Helpers for building small input tables in tests. All questions, answers and recordings are synthetic."""

from __future__ import annotations

import io
import random
import wave
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from askwave.sources import tables

INPUT_TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.InputTable)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The train/test split assigns the CORPUS ids to the training set and the HELD_OUT ids to the test set.
CORPUS = [
    (1, "đau đầu là bệnh gì", "nghỉ ngơi và uống nước", "L1", "head"),
    (2, "đau bụng là bệnh gì", "khám tiêu hóa", "L2", "belly"),
    (3, "sốt cao uống thuốc gì", "uống thuốc hạ sốt", "L3", "fever"),
    (4, "ho khan uống thuốc gì", "uống nước ấm", "L4", None),
    (5, "đau đầu là bệnh gì", "khám thần kinh", "L5", "head"),
]
HELD_OUT = [
    (8, "sốt cao", "uống thuốc hạ sốt", "L3", "fever"),
    (19, "đau bụng", "khám tiêu hóa", "L9", "belly"),
    (26, "gãy xương", "nghỉ ngơi và bó bột", "L8", None),
]


def make_timestamp(seconds: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def typed(*texts: str | None) -> list[tuple]:
    """Build typed-question rows with a null session and ids starting at 0."""
    return [
        (row_id, None, make_timestamp(row_id), text)
        for row_id, text in enumerate(texts)
    ]


def spoken(*texts: str | None) -> list[tuple]:
    """Build transcript rows one second apart, with matching transcript and recording ids starting at 0."""
    return [
        (row_id, row_id, make_timestamp(row_id), text)
        for row_id, text in enumerate(texts)
    ]


def links(pairs: str) -> list[tuple]:
    """Parse edges between single-letter pages: ``"AB BC"`` gives A to B and B to C."""
    return [tuple(pair) for pair in pairs.split()]


def packets(recording_id: int, sizes: list[int], seq_step: int = 1) -> list[tuple]:
    """Build random-noise audio packets of the given sizes for one recording, 1/16 of a second apart."""
    noise = io.BytesIO(random.Random(recording_id).randbytes(sum(sizes)))
    return [
        (recording_id, n * seq_step, make_timestamp(n / 16), "mic", noise.read(size))
        for n, size in enumerate(sizes)
    ]


def make_wav_bytes(
    pcm: bytes, channels: int = 1, width: int = 2, rate: int = 16_000
) -> bytes:
    """Encode PCM audio as WAV bytes using the standard library's ``wave`` module."""
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as file:
        file.setparams((channels, width, rate, 0, "NONE", ""))
        file.writeframes(pcm)
    return buffer.getvalue()


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = (column.split() for column in INPUT_TABLES[name].schema.split(", "))
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_to_table(data_dir: Path, name: str, rows: list[tuple] | pa.Table) -> str:
    """Append ``rows`` to a table as a new Parquet part file and return the table's path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(table_dir)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    for name in rows:
        append_to_table(data_dir, name, rows[name])
    return str(data_dir)


def write_folder(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def given(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(INPUT_TABLES[name].path(data_dir))
