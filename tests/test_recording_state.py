"""The live recorder equals a plain loop over the packets, whatever the batches. All audio is made up."""

import random
from datetime import timedelta
from hashlib import md5

import pytest

from askwave.functions.pcm import recording_bytes
from askwave.sources.keyed_table import KeyedTable
from askwave.streaming import frames, recordings
from askwave.streaming.runner import Pace
from tests.compare import index_by_key, collect_rows
from tests.tables import make_timestamp, append_to_table, packets

INACTIVITY_TIMEOUT = timedelta(seconds=recordings.INACTIVITY_TIMEOUT_SECONDS)


def consume_packets(rows: list[tuple], full_bytes: int) -> list[tuple]:
    """Take packets one at a time until the recording is full or one comes after a silence."""
    taken, n_bytes, latest = [], 0, rows[0][2]
    for row in rows:
        if n_bytes >= full_bytes or row[2] - latest > INACTIVITY_TIMEOUT:
            break
        taken.append(row)
        n_bytes = n_bytes + len(row[4] or b"")
        latest = max(latest, row[2])
    return taken


def build_expected_reports(taken: list[tuple]) -> dict:
    reports, n_bytes = {}, 0
    for recording_id, seq, ts, _, payload in taken:
        size, before = len(payload or b""), n_bytes // 2048
        n_bytes += size
        marks = [
            ("progress", done)
            for done in range(before + 1, n_bytes // 2048 + 1)
            if done % 10 == 0
        ]
        for kind, done in marks + [("irregular", n_bytes // 2048)] * (size != 2048):
            reports[recording_id, seq, kind, done] = (
                ts - taken[0][2]
            ).total_seconds(), size
    return reports


def collect_exported_recordings(spark, output: str) -> dict:
    return index_by_key(
        collect_rows(recordings.read_exported_recordings(spark, output)),
        "recording_id",
        "n_packets",
        "pcm_md5",
    )


def outcome(taken: list[tuple]) -> tuple[int, str]:
    audio = b"".join(row[4] or b"" for row in taken)
    return len(taken), md5(audio[: len(audio) // 2048 * 2048]).hexdigest()


def test_batches_repeats_disorder_and_floods_change_nothing(spark, tmp_path):
    draw = random.Random(0)
    output = str(tmp_path / "out")
    sent = {}
    gaps = [
        timedelta(milliseconds=64),
        timedelta(seconds=-5),
        INACTIVITY_TIMEOUT,
        INACTIVITY_TIMEOUT + timedelta(microseconds=1),
    ]
    for recording_id in range(80):
        ts, n = make_timestamp(0), draw.randint(1, 50)
        for seq in sorted(draw.sample(range(2**62, 2**62 + 2 * n), n)):
            ts += draw.choices(gaps, [70, 3, 3, 1])[0]
            payload = draw.choice(
                [None, *map(draw.randbytes, (0, 1, 2048, 8192, 8192))]
            )
            sent.setdefault(recording_id, []).append(
                (recording_id, seq, ts, "mic", payload)
            )
    sent[-1] = packets(-1, [2048] * 3_000)
    sent[-2] = packets(-2, [0] * 20_000 + [4096])

    batches = [[], [], []]
    for rows in sent.values():
        cuts = [0, *sorted(draw.choices(range(1, len(rows) + 1), k=2)), len(rows)]
        for number, batch in enumerate(batches):
            batch += rows[cuts[number] : cuts[number + 1]] + draw.choices(
                rows[: cuts[number + 1]], k=5
            )
    for batch in batches:
        landed = append_to_table(
            tmp_path, "audio_packets", draw.sample(batch, len(batch))
        )
        recordings.record_stream(spark, landed, output, seconds=3).awaitTermination()

    taken = {
        recording_id: consume_packets(rows, recording_bytes(3))
        for recording_id, rows in sent.items()
    }
    reports = collect_rows(recordings.get_recording_report_log(spark, output).read())
    expected = {
        key: values
        for rows in taken.values()
        for key, values in build_expected_reports(rows).items()
    }
    assert (
        index_by_key(
            reports, "recording_id seq kind frames_done", "elapsed_s", "n_bytes"
        )
        == expected
    )
    assert {row["target_frames"] for row in reports} == {46}
    recordings.close_open_recordings(spark, output)
    assert collect_exported_recordings(spark, output) == {
        recording_id: outcome(rows) for recording_id, rows in taken.items()
    }


def test_a_timeout_closes_a_recording_for_good(spark, tmp_path):
    output = str(tmp_path / "out")
    silent = packets(7, [2048] * 2)
    for batch in ([silent[0]], [(8, 0, make_timestamp(200), "mic", b"")], [silent[1]]):
        landed = append_to_table(tmp_path, "audio_packets", batch)
        recordings.record_stream(
            spark, landed, output, pace=Pace(lateness="2 minutes")
        ).awaitTermination()
    assert collect_exported_recordings(spark, output) == {7: outcome(silent[:1])}


@pytest.mark.parametrize(
    "job", [frames.emit_frames, recordings.record_stream], ids=lambda job: job.__name__
)
def test_a_stop_on_either_side_of_saving_the_state_loses_and_repeats_nothing(
    spark, tmp_path, monkeypatch, job
):
    sent = packets(1, [5_000] * 70)
    output = str(tmp_path / "out")
    merge = KeyedTable.merge
    merges = []

    def stop_before_and_then_after(table, changes):
        merges.append(table)
        if len(merges) != 2:
            merge(table, changes)
        if len(merges) in (2, 3):
            raise InterruptedError("stopped inside a batch")

    monkeypatch.setattr(KeyedTable, "merge", stop_before_and_then_after)
    job(
        spark, append_to_table(tmp_path, "audio_packets", sent[:30]), output
    ).awaitTermination()
    landed = append_to_table(tmp_path, "audio_packets", sent[30:])
    for _ in range(2):
        with pytest.raises(Exception, match="stopped inside a batch"):
            job(spark, landed, output).awaitTermination()
    job(spark, landed, output).awaitTermination()

    if job is frames.emit_frames:
        audio = b"".join(row[4] for row in sent)
        stored = collect_rows(frames.get_frame_log(spark, output).read())
        assert index_by_key(stored, "frame_no", "pcm") == {
            n: audio[n * 2048 :][:2048] for n in range(len(audio) // 2048)
        }
    else:
        assert collect_exported_recordings(spark, output) == {1: outcome(sent[:64])}
        assert (
            recordings.get_recording_report_log(spark, output).read().count() == 64 + 15
        )
