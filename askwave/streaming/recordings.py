"""Assemble recordings from a packet stream and report progress while they are open.

A stateful operator would process each recording in a single task, and a recording's packet count is
unbounded: packets may all be empty, or arrive after it is full. Instead, each batch computes running
aggregates over packet sizes and timestamps, distributing a recording across the cluster, and only
consumed payloads are concatenated. State is persisted in a table: open recordings store their counts
and audio, and closed ones keep a tombstone so that later packets can't reopen them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    md5,
    min_by,
    octet_length,
    sequence,
    substring,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from askwave.functions.pcm import (
    FRAME_BYTES,
    RECORDING_SECONDS,
    recording_bytes,
    whole_frames,
)
from askwave.functions.times import seconds_between
from askwave.operators.frames import concat_ordered_payloads
from askwave.operators.packets import (
    PROGRESS_FRAMES,
    is_consumed,
    is_irregular,
    get_packet_sizes,
)
from askwave.plans.parallel import run_concurrently
from askwave.plans.scratch import materialize
from askwave.plans.skew import lookup, with_running_aggregates
from askwave.sources.batch_log import BatchLog
from askwave.sources.keyed_table import KeyedTable
from askwave.sources.tables import AUDIO_PACKETS
from askwave.sources.wav_files import AUDIO_TABLE_OPTIONS, write_wav
from askwave.streaming.runner import Pace, start

# A longer gap between packets closes the recording, and packets after the gap are dropped.
INACTIVITY_TIMEOUT_SECONDS = 60

STATE_SCHEMA = (
    "recording_id bigint, is_open boolean, complete boolean, n_packets bigint, last_seq bigint, "
    "started timestamp, latest timestamp, pcm binary"
)
RECORDING_SCHEMA = (
    "recording_id bigint, n_packets bigint, n_frames bigint, complete boolean, pcm_md5 string, "
    "file_name string, file_bytes bigint, file_md5 string"
)
REPORT_SCHEMA = (
    "recording_id bigint, seq bigint, kind string, frames_done bigint, target_frames int, "
    "elapsed_s double, sender string, n_bytes int"
)


def record_stream(
    spark: SparkSession,
    packets_path: str,
    output: str,
    seconds: float = RECORDING_SECONDS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Write each recording to ``<output>/wav`` once it has ``seconds`` of audio or its sender times out.

    Progress and irregular packets are reported in the batch where they occur. A recording's ``seq``
    must increase across batches. A timeout is detected when the next packet arrives or, if ``lateness``
    is set, when the stream's event time passes the timeout by that much. Call
    ``close_open_recordings`` once the stream has ended.
    """
    target_bytes = recording_bytes(seconds)
    state_table = _get_state_table(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sizes = materialize(get_packet_sizes(batch), "sizes", spark)
        previous_state = spark.read.schema(STATE_SCHEMA).parquet()
        if state_table.exists():
            previous_state = materialize(
                state_table.read_matching(sizes.select("recording_id")),
                "known",
                options=AUDIO_TABLE_OPTIONS,
            )
        ledger = _build_packet_ledger(sizes, previous_state, target_bytes)
        updates = _compute_next_state(previous_state, ledger, batch, target_bytes)
        if pace.lateness and state_table.exists():
            updates = updates.unionByName(
                _close_timed_out_recordings(state_table, sizes, pace.lateness)
            )
        updates = materialize(updates, "recordings", options=AUDIO_TABLE_OPTIONS)
        # Commit state last: if the job stops in between, the batch is replayed from the previous state.
        run_concurrently(
            spark,
            lambda: get_recording_report_log(spark, output).add(
                batch_id, _build_reports(ledger.filter("is_taken"), target_bytes)
            ),
            lambda: _export_recordings(
                updates.filter(~col("is_open")), output, "closed", batch_id
            ),
        )
        state_table.merge(_clear_closed_audio(updates))

    return start(
        AUDIO_PACKETS.stream(spark, packets_path, pace.files_per_batch),
        output,
        process_batch,
        pace,
    )


def close_open_recordings(spark: SparkSession, output: str) -> None:
    """Export recordings left open by the stopped stream as incomplete, and close them permanently."""
    state_table = _get_state_table(spark, output)
    if state_table.exists():
        closed = state_table.read().filter("is_open").withColumn("is_open", lit(False))
        pending_export = closed.join(
            read_exported_recordings(spark, output), "recording_id", "left_anti"
        )
        _export_recordings(
            pending_export,
            output,
            "ended",
            _get_recording_log(spark, output, "ended").next_number(),
        )
        state_table.merge(_clear_closed_audio(closed))


def read_exported_recordings(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per WAV file written so far."""
    return (
        _get_recording_log(spark, output, "closed")
        .read()
        .union(_get_recording_log(spark, output, "ended").read())
    )


def get_recording_report_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of ``progress`` rows (every tenth frame) and ``irregular`` rows (unexpected packet sizes)."""
    return BatchLog(spark, f"{output}/reports", REPORT_SCHEMA)


def _get_state_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/state", key=["recording_id"], options=AUDIO_TABLE_OPTIONS
    )


def _get_recording_log(spark: SparkSession, output: str, name: str) -> BatchLog:
    return BatchLog(spark, f"{output}/{name}", RECORDING_SCHEMA)


def _build_packet_ledger(
    sizes: DataFrame, previous_state: DataFrame, target_bytes: int
) -> DataFrame:
    """Return new packets received before their recording is full, marking those before any timeout ``is_taken``."""
    state_metadata = previous_state.withColumn("held_bytes", octet_length("pcm")).drop(
        "pcm"
    )
    new_packets = sizes.join(state_metadata, "recording_id", "left")
    new_packets = new_packets.filter(
        isnull("is_open") | (col("is_open") & (col("seq") > col("last_seq")))
    )
    running_totals = with_running_aggregates(
        new_packets,
        ["recording_id"],
        ["seq"],
        sums={"before": col("n_bytes")},
        peaks={"peak": col("ts")},
    )
    ledger = running_totals.withColumn(
        "byte_offset", col("before") + zeroifnull("held_bytes")
    )
    ledger = materialize(ledger.filter(is_consumed(target_bytes)), "ledger")

    exceeds_timeout = (
        seconds_between(greatest("peak", "latest"), "ts") > INACTIVITY_TIMEOUT_SECONDS
    )
    recording_bounds = ledger.groupBy("recording_id").agg(
        F.min(when(exceeds_timeout, col("seq"))).alias("silent_from"),
        min_by("ts", "seq").alias("first_ts"),
    )
    is_accepted = isnull("silent_from") | (col("seq") < col("silent_from"))
    return lookup(ledger, recording_bounds, "recording_id").withColumns(
        {"is_taken": is_accepted, "started": coalesce("started", "first_ts")}
    )


def _compute_next_state(
    previous_state: DataFrame, ledger: DataFrame, packets: DataFrame, target_bytes: int
) -> DataFrame:
    """Return the updated state of every recording in the ledger."""
    is_accepted = col("is_taken")
    recording_stats = ledger.groupBy("recording_id").agg(
        bool_and(is_accepted).alias("is_heard"),
        bool_or(
            is_accepted & (col("byte_offset") + col("n_bytes") >= target_bytes)
        ).alias("complete"),
        (zeroifnull(F.max("n_packets")) + count_if(is_accepted)).alias("n_packets"),
        F.max("seq").alias("last_seq"),
        F.min("started").alias("started"),
        F.max(greatest("ts", "latest")).alias("latest"),
    )
    payload_keys = ledger.filter(is_accepted & (col("n_bytes") > 0)).select(
        "recording_id", "seq"
    )
    buffered_audio = previous_state.filter("is_open").selectExpr(
        "recording_id", "last_seq AS seq", "pcm AS payload"
    )
    payloads = buffered_audio.union(
        lookup(packets, payload_keys, payload_keys.columns, "left_semi").select(
            *buffered_audio.columns
        )
    )
    audio = payloads.groupBy("recording_id").agg(concat_ordered_payloads().alias("pcm"))
    return (
        recording_stats.join(audio, "recording_id", "left")
        .withColumns(
            {
                "is_open": col("is_heard") & ~col("complete"),
                "pcm": coalesce("pcm", lit(b"")),
            }
        )
        .select(*previous_state.columns)
    )


def _close_timed_out_recordings(
    state_table: KeyedTable, sizes: DataFrame, lateness: str
) -> DataFrame:
    """Return open recordings absent from this batch that timed out as of the watermark, marked as closed."""
    max_event_micros = lit(sizes.agg(F.max(unix_micros("ts"))).first()[0]).cast(
        "bigint"
    )
    watermark = timestamp_micros(max_event_micros) - expr(f"INTERVAL {lateness}")
    is_timed_out = seconds_between("latest", watermark) > INACTIVITY_TIMEOUT_SECONDS
    timed_out = (
        state_table.read()
        .filter(col("is_open") & is_timed_out)
        .join(sizes, "recording_id", "left_anti")
    )
    return timed_out.withColumn("is_open", lit(False))


def _clear_closed_audio(recordings: DataFrame) -> DataFrame:
    return recordings.withColumn("pcm", when(col("is_open"), col("pcm")))


def _build_reports(accepted_packets: DataFrame, target_bytes: int) -> DataFrame:
    frames_before = whole_frames("byte_offset")
    frames_after = whole_frames(col("byte_offset") + col("n_bytes"))
    next_milestone = frames_before - frames_before % PROGRESS_FRAMES + PROGRESS_FRAMES
    milestones = explode(
        sequence(next_milestone, frames_after, lit(PROGRESS_FRAMES).cast("bigint"))
    )
    progress = accepted_packets.filter(next_milestone <= frames_after).withColumns(
        {"kind": lit("progress"), "frames_done": milestones}
    )
    irregular = accepted_packets.filter(is_irregular()).withColumns(
        {"kind": lit("irregular"), "frames_done": frames_after}
    )
    return progress.unionByName(irregular).withColumns(
        {
            "target_frames": lit(target_bytes // FRAME_BYTES),
            "elapsed_s": seconds_between("started", "ts"),
        }
    )


def _export_recordings(
    closed: DataFrame, output: str, log_name: str, batch_id: int
) -> None:
    recordings = (
        closed.withColumn("n_frames", whole_frames(octet_length("pcm")))
        .withColumn(
            "pcm", substring("pcm", lit(1), (col("n_frames") * FRAME_BYTES).cast("int"))
        )
        .withColumn("pcm_md5", md5("pcm"))
    )
    _get_recording_log(closed.sparkSession, output, log_name).add(
        batch_id, write_wav(recordings, f"{output}/wav")
    )
