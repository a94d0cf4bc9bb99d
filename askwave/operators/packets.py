"""Audio packet metrics computed from sizes and timestamps only.

These operators use the packet *ledger*, a table of per-packet metadata without payloads. It is
about 1% of the data size, and its running totals scale to recordings of unbounded length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from askwave.functions.pcm import (
    FRAME_BYTES,
    RECORDING_BYTES,
    payload_size,
    whole_frames,
)
from askwave.functions.times import micros_between, seconds_between
from askwave.plans.scratch import materialize
from askwave.plans.skew import lookup, with_running_aggregates

PROGRESS_FRAMES = 10
GAP_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def get_packet_sizes(packets: DataFrame) -> DataFrame:
    """Return ``recording_id, seq, ts, sender, n_bytes``, deduplicating redelivered packets."""
    return packets.select(
        "recording_id", "seq", "ts", "sender", payload_size().alias("n_bytes")
    ).distinct()


def build_packet_ledger(packets: DataFrame) -> DataFrame:
    """Extend ``get_packet_sizes`` with ``byte_offset`` and ``previous_ts``, computed per recording in ``seq`` order."""
    return with_running_aggregates(
        get_packet_sizes(packets),
        by=["recording_id"],
        order=["seq"],
        sums={"byte_offset": col("n_bytes")},
        lasts={"previous_ts": col("ts")},
    )


def is_consumed(full_bytes: int = RECORDING_BYTES) -> Column:
    """Return whether a packet starts before ``full_bytes``. If so, it is consumed in full, even past the limit."""
    return col("byte_offset") < full_bytes


def is_irregular(expected_bytes: int = FRAME_BYTES) -> Column:
    return col("n_bytes") != expected_bytes


def compute_recording_stats(
    ledger: DataFrame, full_bytes: int = RECORDING_BYTES
) -> DataFrame:
    """Aggregate consumed and ignored packets per recording, and flag complete recordings."""
    consumed = is_consumed(full_bytes)
    return (
        ledger.groupBy("recording_id")
        .agg(
            count_if(consumed).alias("n_packets"),
            count_if(~consumed).alias("n_ignored"),
            count_if(consumed & is_irregular()).alias("n_irregular"),
            F.max(when(consumed, col("seq"))).alias("last_seq"),
            F.sum(when(consumed, col("n_bytes"))).alias("consumed_bytes"),
            F.sum("n_bytes").alias("sent_bytes"),
        )
        .withColumns(
            {
                "n_frames": whole_frames("consumed_bytes"),
                "leftover_bytes": (col("consumed_bytes") % FRAME_BYTES).cast("int"),
                "complete": col("consumed_bytes") >= full_bytes,
            }
        )
        .drop("consumed_bytes")
    )


def irregular_packets(
    ledger: DataFrame,
    expected_bytes: int = FRAME_BYTES,
    full_bytes: int = RECORDING_BYTES,
) -> DataFrame:
    """Return consumed packets whose size differs from ``expected_bytes`` (one frame by default)."""
    return ledger.filter(is_consumed(full_bytes) & is_irregular(expected_bytes)).drop(
        "previous_ts"
    )


def compute_recording_progress(
    ledger: DataFrame,
    interval: int = PROGRESS_FRAMES,
    full_bytes: int = RECORDING_BYTES,
) -> DataFrame:
    """Compute the seconds elapsed since each recording's first packet, every ``interval`` frames."""
    start_bucket = floor(whole_frames("byte_offset") / interval)
    end_bucket = floor(whole_frames(col("byte_offset") + col("n_bytes")) / interval)
    milestones = when(
        end_bucket > start_bucket,
        struct("ts", sequence(start_bucket + 1, end_bucket).alias("marks")),
    )
    is_first = isnull("previous_ts")
    return (
        ledger.filter(
            is_consumed(full_bytes) & (is_first | (end_bucket > start_bucket))
        )
        .groupBy("recording_id")
        .agg(
            F.max(when(is_first, col("ts"))).alias("started"),
            collect_list(milestones).alias("packets"),
        )
        .select("recording_id", "started", inline("packets"))
        .withColumn("mark", explode("marks"))
        .select(
            "recording_id",
            (col("mark") * interval).alias("frames_done"),
            lit(full_bytes // FRAME_BYTES).alias("target_frames"),
            seconds_between("started", "ts").alias("elapsed_s"),
        )
    )


def find_packet_stalls(ledger: DataFrame, threshold_s: float = 1.0) -> DataFrame:
    """Return packets preceded by a gap longer than ``threshold_s``, with the frame count at the stall."""
    return ledger.select(
        "recording_id",
        "seq",
        col("previous_ts").alias("stalled_at"),
        seconds_between("previous_ts", "ts").alias("gap_s"),
        whole_frames("byte_offset").alias("frames_done"),
    ).filter(col("gap_s") > threshold_s)


def compute_gap_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate median and tail packet inter-arrival times per sender using a mergeable sketch."""
    gap = micros_between("previous_ts", "ts")
    quantiles = percentile_approx(gap, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        ledger.dropna(subset=["sender", "previous_ts"])
        .groupBy("sender")
        .agg(
            count("*").alias("n_gaps"),
            *(quantiles[i].alias(name) for i, name in enumerate(GAP_QUANTILES)),
        )
    )


def summarize_sender_health(packets: DataFrame) -> DataFrame:
    """Summarize traffic per sender, including counts of incomplete and multi-sender recordings.

    Completeness depends only on the total bytes sent to a recording, so no sort is needed.
    """
    sender_stats = (
        get_packet_sizes(packets)
        .groupBy("recording_id", "sender")
        .agg(
            count("*").alias("n_packets"),
            F.sum("n_bytes").alias("n_bytes"),
            count_if(is_irregular()).alias("n_irregular"),
            F.max("ts").alias("last_ts"),
        )
    )
    sender_stats = materialize(sender_stats, "sender-shares")
    recording_flags = sender_stats.groupBy("recording_id").agg(
        (F.sum("n_bytes") < RECORDING_BYTES).alias("incomplete"),
        (count("sender") > 1).alias("mixed"),
    )
    return (
        lookup(sender_stats.dropna(subset=["sender"]), recording_flags, "recording_id")
        .groupBy("sender")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_packets", "n_bytes", "n_irregular")
            ),
            count("*").alias("n_recordings"),
            count_if("incomplete").alias("n_incomplete"),
            count_if("mixed").alias("n_mixed"),
            F.max("last_ts").alias("last_ts"),
        )
    )
