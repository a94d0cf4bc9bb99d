"""Format constants and column expressions for raw PCM audio."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    floor,
    greatest,
    lit,
    log10,
    octet_length,
)

# Microphone format: mono, signed 16-bit little-endian samples at 16 kHz, processed in
# frames of 1,024 samples and recordings of ten seconds, rounded down to whole frames.
SAMPLE_RATE = 16_000
SAMPLE_BYTES = 2
FRAME_SAMPLES = 1_024
RECORDING_SECONDS = 10

FULL_SCALE = 32_768
BYTES_PER_SECOND = SAMPLE_RATE * SAMPLE_BYTES
FRAME_BYTES = FRAME_SAMPLES * SAMPLE_BYTES
SAMPLE_TYPE = np.dtype("<i2")


def recording_bytes(seconds: float) -> int:
    """Return the size in bytes of a complete recording of the given duration."""
    n_frames = int(SAMPLE_RATE * seconds) // FRAME_SAMPLES
    if n_frames < 1:
        raise ValueError(f"a recording of {seconds} seconds holds no frame")
    return n_frames * FRAME_BYTES


RECORDING_BYTES = recording_bytes(RECORDING_SECONDS)


def payload_size(payload: Column | str = "payload") -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length(payload), lit(0))


def whole_frames(n_bytes: Column | str, frame_bytes: int = FRAME_BYTES) -> Column:
    return call_function("div", n_bytes, lit(frame_bytes))


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time. The casts reinterpret the bytes without decoding."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def decode_samples(pcm: Column | str) -> Column:
    """Decode a frame or recording into an ``array<smallint>`` of samples."""
    return arrow_udf(_decode, "array<smallint>")(pcm)


def audio_levels(pcm: Column | str) -> Column:
    """Compute ``struct<n_samples, peak, rms, n_clipped>``. The audio must contain at least one sample."""
    return arrow_udf(
        _levels, "struct<n_samples: bigint, peak: int, rms: double, n_clipped: bigint>"
    )(pcm)


def level_band(rms: Column | str, width_db: int = 10) -> Column:
    """Convert RMS to dBFS, rounded down to a multiple of ``width_db``. Silence is clamped to an RMS of 1."""
    dbfs = 20 * log10(greatest(rms, lit(1.0)) / FULL_SCALE)
    return (floor(dbfs / width_db) * width_db).cast("int")


def _decode(pcm: pa.Array) -> pa.Array:
    """Reinterpret the batch's byte buffer as samples, without copying it."""
    pcm = pcm.cast(pa.binary())
    _, offsets_buffer, data_buffer = pcm.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        pcm.offset : pcm.offset + len(pcm) + 1
    ]
    if (np.diff(offsets) % SAMPLE_BYTES).any():
        raise ValueError("audio must consist of whole samples")
    samples = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], SAMPLE_TYPE)
    return pa.ListArray.from_arrays(
        (offsets - offsets[0]) // SAMPLE_BYTES, samples, mask=pcm.is_null()
    )


def _levels(pcm: pa.Array) -> pa.Array:
    rows = []
    for audio in pcm:
        samples = np.frombuffer(audio.as_buffer(), SAMPLE_TYPE)
        peak = max(int(samples.max()), -int(samples.min()))
        rms = np.sqrt(
            np.square(samples, dtype=np.int32).sum(dtype=np.int64) / len(samples)
        )
        n_clipped = np.count_nonzero(
            (samples == FULL_SCALE - 1) | (samples == -FULL_SCALE)
        )
        rows.append((len(samples), peak, rms, n_clipped))
    return pa.array(
        rows,
        pa.struct(
            {
                "n_samples": pa.int64(),
                "peak": pa.int32(),
                "rms": pa.float64(),
                "n_clipped": pa.int64(),
            }
        ),
    )
