"""Column expressions for encoding raw PCM audio as WAV and parsing WAV headers."""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    format_string,
    lit,
    octet_length,
    shiftright,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_type

from askwave.functions.pcm import BYTES_PER_SECOND, SAMPLE_BYTES, SAMPLE_RATE

# RIFF layout: the chunk header (ID and size), and the fields of the format chunk (encoding, channels,
# sample rate, byte rate, block align, bits per sample).
CHUNK_HEADER = "<4sI"
FORMAT_CHUNK = "<HHIIHH"
FIRST_CHUNK = 12
INTEGER_PCM = 1
SUPPORTED_BITS = (8, 16, 24, 32)

LAYOUT = pa.struct(
    {
        "status": pa.string(),
        "channels": pa.int32(),
        "sample_rate": pa.int64(),
        "bits": pa.int32(),
        "n_samples": pa.int64(),
        "data_start": pa.int32(),
        "data_bytes": pa.int32(),
    }
)


def wav_file(pcm: Column | str) -> Column:
    """Encode microphone PCM audio as WAV bytes with the standard 44-byte header."""
    audio_format = struct.pack(
        FORMAT_CHUNK,
        INTEGER_PCM,
        1,
        SAMPLE_RATE,
        BYTES_PER_SECOND,
        SAMPLE_BYTES,
        8 * SAMPLE_BYTES,
    )
    fixed_header = (
        b"WAVE"
        + struct.pack(CHUNK_HEADER, b"fmt ", len(audio_format))
        + audio_format
        + b"data"
    )
    size = octet_length(pcm)
    return concat(
        lit(b"RIFF"),
        _uint32(len(fixed_header) + 4 + size),
        lit(fixed_header),
        _uint32(size),
        pcm,
    )


def wav_layout(content: Column | str) -> Column:
    """Parse a WAV file's header into a ``LAYOUT`` struct.

    The status is ok, truncated, invalid or unsupported. For the last two, all other fields are null.
    """
    # Mark the UDF nondeterministic, or Spark inlines it into a downstream filter and sends every file
    # to a second Python worker.
    return arrow_udf(_layouts, from_arrow_type(LAYOUT)).asNondeterministic()(content)


def _uint32(number: Column) -> Column:
    """Encode a number as a little-endian unsigned 32-bit integer."""
    le_bytes = (shiftright(number, shift).bitwiseAND(0xFF) for shift in (0, 8, 16, 24))
    return unhex(format_string("%02x%02x%02x%02x", *le_bytes))


def _layouts(contents: pa.Array) -> pa.Array:
    return pa.array([_layout(content.as_py() or b"") for content in contents], LAYOUT)


def _layout(content: bytes) -> dict:
    if content[:4] != b"RIFF" or content[8:FIRST_CHUNK] != b"WAVE":
        return {"status": "invalid"}
    audio_format, offset = None, FIRST_CHUNK
    while offset + struct.calcsize(CHUNK_HEADER) <= len(content):
        chunk_id, size = struct.unpack_from(CHUNK_HEADER, content, offset)
        offset += struct.calcsize(CHUNK_HEADER)
        actual_size = min(size, len(content) - offset)
        if chunk_id == b"data":
            return (
                _audio_layout(audio_format, offset, actual_size, size)
                if audio_format
                else {"status": "invalid"}
            )
        if chunk_id == b"fmt " and actual_size >= struct.calcsize(FORMAT_CHUNK):
            audio_format = struct.unpack_from(FORMAT_CHUNK, content, offset)
        offset += size + size % 2
    return {"status": "invalid"}


def _audio_layout(
    audio_format: tuple, start: int, actual_size: int, declared_size: int
) -> dict:
    encoding, channels, sample_rate, _, _, bits = audio_format
    if (
        encoding != INTEGER_PCM
        or not channels
        or not sample_rate
        or bits not in SUPPORTED_BITS
    ):
        return {"status": "unsupported"}
    block_align = channels * bits // 8
    return {
        "status": "truncated" if actual_size < declared_size else "ok",
        "channels": channels,
        "sample_rate": sample_rate,
        "bits": bits,
        "n_samples": actual_size // block_align,
        "data_start": start,
        "data_bytes": actual_size - actual_size % block_align,
    }
