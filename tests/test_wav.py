"""Tests for reading WAV files. The malformed files are synthetic."""

import io
import struct
import wave

import pyarrow as pa
import pytest

from askwave.functions import pcm, wav
from askwave.jobs import audio as audio_jobs
from askwave.queries import audio
from tests.compare import index_by_key, collect_rows
from tests.tables import (
    make_timestamp,
    given,
    append_to_table,
    packets,
    make_wav_bytes,
    write_folder,
    write_tables,
)

SAMPLE_PCM = bytes(range(24))
PLAIN_WAV = make_wav_bytes(SAMPLE_PCM)
ODD_LENGTH_CHUNK = b"LIST" + struct.pack("<I", 3) + b"abc\0"

# File path -> (content, expected status, expected PCM data).
WAV_CASES = {
    "plain.wav": (PLAIN_WAV, "ok", SAMPLE_PCM),
    "deeper/stereo 24%.wav": (
        make_wav_bytes(SAMPLE_PCM, channels=2, width=3, rate=44_100),
        "ok",
        SAMPLE_PCM,
    ),
    "no_samples.wav": (make_wav_bytes(b""), "ok", b""),
    "padded_chunk.wav": (
        PLAIN_WAV[:36] + ODD_LENGTH_CHUNK + PLAIN_WAV[36:],
        "ok",
        SAMPLE_PCM,
    ),
    "trailing_bytes.wav": (PLAIN_WAV + b"junk", "ok", SAMPLE_PCM),
    "cut_in_a_sample.wav": (PLAIN_WAV[:-3], "truncated", SAMPLE_PCM[:-4]),
    "float.wav": (
        PLAIN_WAV[:20] + struct.pack("<H", 3) + PLAIN_WAV[22:],
        "unsupported",
        None,
    ),
    "no_channels.wav": (
        PLAIN_WAV[:22] + struct.pack("<H", 0) + PLAIN_WAV[24:],
        "unsupported",
        None,
    ),
    "data_first.wav": (
        PLAIN_WAV[:12] + PLAIN_WAV[36:] + PLAIN_WAV[12:36],
        "invalid",
        None,
    ),
    "cut_in_the_header.wav": (PLAIN_WAV[:42], "invalid", None),
    "speech.mp3": (b"ID3" + bytes(60), "invalid", None),
    "empty/nothing.wav": (b"", "invalid", None),
}


def extract_status_and_pcm(content: bytes) -> tuple[str, bytes | None]:
    (layout,) = wav._layouts(pa.array([content])).to_pylist()
    start = layout["data_start"]
    return layout["status"], start and content[start : start + layout["data_bytes"]]


@pytest.mark.parametrize("name", WAV_CASES)
def test_chunk_parsing_returns_expected_status_and_pcm(name):
    assert extract_status_and_pcm(WAV_CASES[name][0]) == WAV_CASES[name][1:]


def test_pcm_from_valid_files_matches_stdlib_wave(data_dir):
    valid_wavs = [
        content
        for content in given(data_dir, "wav_files")["content"].to_pylist()
        if extract_status_and_pcm(content)[0] == "ok"
    ]
    assert valid_wavs
    for content in valid_wavs:
        with wave.open(io.BytesIO(content)) as file:
            assert extract_status_and_pcm(content)[1] == file.readframes(
                file.getnframes()
            )


def test_decode_handles_sliced_arrays_and_nulls():
    frames = pa.array([b"\x09\x00", bytes.fromhex("0100FFFFFF7F0080"), None, b""])
    assert pcm._decode(frames[1:]).to_pylist() == [[1, -1, 32767, -32768], None, []]
    with pytest.raises(ValueError, match="whole samples"):
        pcm._decode(pa.array([b"odd"]))


def test_import_returns_one_row_per_file_including_empty_files(spark, tmp_path):
    folder = write_folder(
        tmp_path / "in", {name: content for name, (content, _, _) in WAV_CASES.items()}
    )
    rows = collect_rows(
        audio_jobs.import_wav_files(spark, folder, str(tmp_path / "out"))
    )
    assert index_by_key(rows, "path", "status", "pcm") == {
        name: case[1:] for name, case in WAV_CASES.items()
    }


def test_record_wav_files_is_idempotent(spark, tmp_path):
    recording = packets(7, [3000, 3000])
    path = append_to_table(tmp_path, "audio_packets", recording)
    for _ in range(2):
        audio_jobs.record_wav_files(spark, path, str(tmp_path / "out"))
    written = {
        file.name: file.read_bytes() for file in (tmp_path / "out" / "wav").iterdir()
    }
    assert written == {
        "audio_7.wav": make_wav_bytes((recording[0][-1] + recording[1][-1])[:4096])
    }


def test_pending_transcriptions_include_only_new_files_and_connection_failures(
    spark, tmp_path
):
    files = [
        ("new", 1, PLAIN_WAV),
        ("unnamed", None, PLAIN_WAV),
        ("retry", 2, PLAIN_WAV),
        ("done", 3, PLAIN_WAV),
        ("mute", 4, make_wav_bytes(b"")),
    ]
    connection_error = "Lỗi khi kết nối"
    recognition_error = "Không thể nhận diện"
    attempts = [
        (1, 2, make_timestamp(0), recognition_error),
        (2, 2, make_timestamp(0), connection_error),
        (3, 3, make_timestamp(9), recognition_error),
        (4, 3, make_timestamp(0), connection_error),
    ]
    rows = collect_rows(
        audio.pending_transcriptions(
            spark, write_tables(tmp_path, wav_files=files, transcripts=attempts * 2)
        )
    )
    assert index_by_key(rows, "path", "reason", "n_attempts") == {
        "new": ("new", 0),
        "unnamed": ("new", 0),
        "retry": ("retry", 2),
    }


def test_stored_files_are_parsed_in_small_arrow_batches(spark, tmp_path, monkeypatch):
    original_layouts = wav._layouts

    def parse_layouts_with_size_limit(contents: pa.Array) -> pa.Array:
        if contents.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {contents.nbytes} bytes")
        return original_layouts(contents)

    monkeypatch.setattr(wav, "_layouts", parse_layouts_with_size_limit)
    files = [
        (f"{number}.wav", number, make_wav_bytes(bytes(320_000)))
        for number in range(40)
    ]
    pending = audio.pending_transcriptions(
        spark, write_tables(tmp_path, wav_files=files, transcripts=[])
    )
    assert index_by_key(collect_rows(pending), "path", "duration_s") == {
        path: 10 for path, _, _ in files
    }
