"""Split variable-size packets into fixed-size frames.

Payloads are shuffled once, into *chunks* of consecutive packets (the ``stretch`` column), so a
recording of any length is distributed across the cluster. The packet ledger provides each chunk's
start offset. Nearly all frames then lie within one chunk; only the fragments at chunk boundaries
are shuffled again to be reassembled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from askwave.functions.pcm import (
    FRAME_BYTES,
    FRAME_SAMPLES,
    SAMPLE_BYTES,
    decode_samples,
    concat_bytes,
    payload_size,
    whole_frames,
)
from askwave.operators.packets import build_packet_ledger
from askwave.plans.scratch import materialize

# A chunk spans 2 ** CHUNK_BITS consecutive seq values, so it holds at most that many packets.
CHUNK_BITS = 8


def frame_packets(packets: DataFrame, frame_samples: int = FRAME_SAMPLES) -> DataFrame:
    """Return ``recording_id, frame_no, ts, pcm`` for every full frame, regardless of recording length.

    Materialize the frames before applying a Python UDF to ``pcm``. Otherwise Spark inlines the slicing
    into the UDF's argument and buffers a copy of the whole chunk for every frame.
    """
    frame_bytes = frame_samples * SAMPLE_BYTES
    return split_into_frames(packets, build_packet_ledger(packets), frame_bytes).filter(
        is_full(frame_bytes)
    )


def decode_frames(packets: DataFrame) -> DataFrame:
    """Return ``recording_id, frame_no, samples`` for every full frame."""
    frames = materialize(frame_packets(packets), "frames")
    return frames.select(
        "recording_id", "frame_no", decode_samples("pcm").alias("samples")
    )


def is_full(frame_bytes: int = FRAME_BYTES) -> Column:
    return octet_length("pcm") == frame_bytes


def concat_ordered_payloads() -> Column:
    """Concatenate a bounded group's payloads in ``seq`` order. The aggregate deduplicates before the shuffle."""
    packet = when(payload_size() > 0, struct("seq", "payload"))
    return concat_bytes(sort_array(collect_set(packet))["payload"])


def split_into_frames(
    packets: DataFrame, ledger: DataFrame, frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Split packets into frames using the ledger's offsets, including each recording's trailing partial frame.

    A frame's ``ts`` is that of the packet that completed it, and null for a partial frame.
    """
    frame_index = partial(whole_frames, frame_bytes=frame_bytes)
    chunk_id = shiftright("seq", CHUNK_BITS).alias("stretch")
    chunk_audio = packets.groupBy("recording_id", chunk_id).agg(
        concat_ordered_payloads().alias("audio")
    )

    end_offset = col("byte_offset") + col("n_bytes")
    timestamps = array_repeat(
        "ts", (frame_index(end_offset) - frame_index("byte_offset")).cast("int")
    ).alias("stamps")
    chunk_offsets = (
        ledger.filter(col("n_bytes") > 0)
        .groupBy("recording_id", chunk_id)
        .agg(
            F.min("byte_offset").alias("start"),
            F.max(end_offset).alias("end"),
            flatten(
                sort_array(collect_list(struct("seq", timestamps)))["stamps"]
            ).alias("stamps"),
        )
    )

    frame_numbers = sequence(frame_index("start"), frame_index(col("end") - 1))
    frame_start = col("frame_no") * frame_bytes - col("start")
    slice_start = greatest(frame_start, lit(0))
    slices = (
        chunk_audio.join(
            chunk_offsets.hint("shuffle_hash"), ["recording_id", "stretch"]
        )
        .select(
            "*",
            inline(
                arrays_zip(frame_numbers.alias("frame_no"), col("stamps").alias("ts"))
            ),
        )
        .withColumn(
            "pcm",
            substring(
                "audio",
                (slice_start + 1).cast("int"),
                (frame_start + frame_bytes - slice_start).cast("int"),
            ),
        )
    )
    reassembled = (
        slices.filter(~is_full(frame_bytes))
        .groupBy("recording_id", "frame_no")
        .agg(
            F.max("ts").alias("ts"),
            concat_bytes(
                sort_array(collect_list(struct("stretch", "pcm")))["pcm"]
            ).alias("pcm"),
        )
    )
    return (
        slices.filter(is_full(frame_bytes))
        .select(*reassembled.columns)
        .union(reassembled)
    )
