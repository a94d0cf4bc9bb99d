"""Tests for framing and recording assembly using synthetic audio packets."""

import struct
from collections import Counter
from hashlib import md5

import pytest

from askwave.functions.pcm import recording_bytes
from askwave.operators import frames, recordings
from askwave.queries import audio, streams
from tests.compare import index_by_key, collect_rows
from tests.tables import make_arrow_table, make_timestamp, packets, make_wav_bytes

# Each case is (packet sizes, (packets consumed, packets ignored, frames, leftover bytes, complete)).
FRAMING_CASES = [
    ([2048] * 156, (156, 0, 156, 0, True)),
    ([2048] * 160, (156, 4, 156, 0, True)),
    ([2048] * 155 + [8192], (156, 0, 159, 0, True)),
    ([1440] * 230, (222, 8, 156, 192, True)),
    ([1000, 1000, 3000], (3, 0, 2, 904, False)),
    ([2048, 0, 2048], (3, 0, 2, 0, False)),
    ([0], (1, 0, 0, 0, False)),
    ([8192] * 300, (39, 261, 156, 0, True)),
]
RECORDINGS = [
    packets(recording_id, sizes)
    for recording_id, (sizes, _) in enumerate(FRAMING_CASES)
]


def reverse_with_duplicates(*packet_lists):
    """Return all packets in reverse order, followed by a duplicate of every third packet."""
    rows = [packet for recording in packet_lists for packet in recording]
    return rows[::-1] + rows[::3]


def concat_pcm(recording) -> bytes:
    return b"".join(packet[-1] for packet in recording)


def test_recording_consumes_whole_packets_until_complete(run):
    rows = run(
        audio.assemble_recordings, audio_packets=reverse_with_duplicates(*RECORDINGS)
    )
    counts = index_by_key(
        rows,
        "recording_id",
        "n_packets",
        "n_ignored",
        "n_frames",
        "leftover_bytes",
        "complete",
    )
    assert counts == {
        recording_id: expected
        for recording_id, (_, expected) in enumerate(FRAMING_CASES)
    }
    for row in rows:
        assert (
            row["pcm_md5"]
            == md5(
                concat_pcm(RECORDINGS[row["recording_id"]])[: 2048 * row["n_frames"]]
            ).hexdigest()
        )


def test_wav_files_match_stdlib_output(run):
    rows = run(
        audio.record_wav_files, audio_packets=reverse_with_duplicates(*RECORDINGS)
    )
    assert index_by_key(rows, "recording_id", "n_irregular") == dict(
        enumerate([0, 0, 1, 222, 3, 1, 1, 39])
    )
    for row in rows:
        expected = make_wav_bytes(
            concat_pcm(RECORDINGS[row["recording_id"]])[: 2048 * row["n_frames"]]
        )
        assert (row["file_bytes"], row["file_md5"]) == (
            len(expected),
            md5(expected).hexdigest(),
        )


@pytest.mark.parametrize("seq_step", [1, 100, 10**9])
def test_framing_ignores_sequence_number_gaps(run, seq_step):
    recording = packets(1, [1, 0, 700, 8192, 3, 2048, 1023] * 60, seq_step)
    pcm = concat_pcm(recording)
    expected = {
        n: md5(pcm[2048 * n : 2048 * (n + 1)]).hexdigest()
        for n in range(len(pcm) // 2048)
    }
    rows = run(audio.frame_packets, audio_packets=reverse_with_duplicates(recording))
    assert index_by_key(rows, "frame_no", "pcm_md5") == expected
    completed_at = index_by_key(rows, "frame_no", "ts")
    assert [completed_at[n] for n in range(5)] == [make_timestamp(3 / 16)] * 4 + [
        make_timestamp(5 / 16)
    ]


def test_progress_is_reported_at_every_tenth_frame(run):
    rows = run(
        audio.recording_progress,
        audio_packets=reverse_with_duplicates(RECORDINGS[1], RECORDINGS[4]),
    )
    assert index_by_key(rows, "frames_done", "elapsed_s") == {
        done: (done - 1) / 16 for done in range(10, 151, 10)
    }


def test_recording_size_rounds_down_to_whole_frames():
    assert (recording_bytes(10), recording_bytes(0.2)) == (156 * 2048, 3 * 2048)
    with pytest.raises(ValueError, match="no frame"):
        recording_bytes(0.05)


def test_frame_size_and_recording_duration_are_configurable(spark):
    recording = packets(1, [1500] * 9)
    packets_df = spark.createDataFrame(
        make_arrow_table("audio_packets", reverse_with_duplicates(recording))
    )
    pcm = concat_pcm(recording)
    pcm_by_frame = index_by_key(
        collect_rows(frames.frame_packets(packets_df, frame_samples=500)),
        "frame_no",
        "pcm",
    )
    assert pcm_by_frame == {n: pcm[1000 * n : 1000 * (n + 1)] for n in range(13)}
    (row,) = collect_rows(recordings.assemble_recordings(packets_df, seconds=0.2))
    assert (row["n_packets"], row["complete"], row["pcm"]) == (5, True, pcm[: 3 * 2048])


def make_extreme_sample_packets():
    """Build packets for one frame that starts with boundary sample values and is split mid-sample."""
    frame = struct.pack("<5h", 0, 1, -1, 32767, -32768).ljust(2048, b"\0")
    return [
        (1, 0, make_timestamp(0), None, frame[:3]),
        (1, 1, make_timestamp(1), None, None),
        (1, 2, make_timestamp(3), None, frame[3:]),
    ]


def test_decodes_sample_split_across_packets(run):
    (row,) = run(audio.decode_samples, audio_packets=make_extreme_sample_packets())
    assert row["samples"] == [0, 1, -1, 32767, -32768] + [0] * 1019


def test_levels_count_positive_and_negative_clipping(run):
    (row,) = run(
        audio.recording_levels,
        audio_packets=make_extreme_sample_packets() + packets(2, [100]),
    )
    assert (row["n_samples"], row["peak"], row["n_clipped"]) == (1024, 32768, 2)
    assert row["rms"] == pytest.approx(((2 + 32767**2 + 32768**2) / 1024) ** 0.5)


def test_stall_requires_gap_over_one_second(run):
    rows = run(audio.packet_stalls, audio_packets=make_extreme_sample_packets())
    assert index_by_key(rows, "seq", "stalled_at", "gap_s", "frames_done") == {
        2: (make_timestamp(1), 2, 0)
    }


def test_stream_closes_recording_after_gap_over_one_minute(run):
    arrival_seconds = {1: [0, 60, 120], 2: [0, 61, 62], 3: [100, 0, 160]}
    rows = [
        (recording_id, seq, make_timestamp(s), None, bytes(2048))
        for recording_id in arrival_seconds
        for seq, s in enumerate(arrival_seconds[recording_id])
    ]
    closed_recordings = run(streams.stream_recordings, audio_packets=rows)
    assert index_by_key(closed_recordings, "recording_id", "n_frames") == {
        1: 3,
        2: 1,
        3: 3,
    }
    assert Counter(row["complete"] for row in closed_recordings) == {False: 3}
