"""Tests for jobs that call external services. All services are stubs with synthetic responses."""

import uuid
from pathlib import Path

import pytest

from askwave.jobs import services, training
from askwave.operators.service_calls import LiveService
from askwave.sources.versions import get_current_version
from tests.compare import read_json_lines, index_by_key, collect_rows
from tests.tables import (
    CORPUS,
    make_timestamp,
    append_to_table,
    spoken,
    make_wav_bytes,
    write_folder,
)


def counting(calls: Path, respond):
    """Create a stub service that records each call as a marker file, since calls run in other processes."""
    calls.mkdir()

    def handle_request(request):
        (calls / uuid.uuid4().hex).touch()
        return respond(request)

    return LiveService(lambda: handle_request, n_tasks=2, calls_per_save=1)


def n_calls(calls: Path) -> int:
    return len(list(calls.iterdir()))


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> tuple[str, str, str]:
    """Return the paths of the transcripts, fallback replies and index.

    Two transcripts are confident matches, three are low-confidence (only the last has a reply) and one has no audio.
    """
    input_dir = tmp_path_factory.mktemp("inputs")
    training.index_corpus(
        spark, append_to_table(input_dir, "qa_pairs", CORPUS), str(input_dir / "index")
    )
    transcripts = spoken(
        "sốt cao", "sốt cao xyz", "gãy xương", "gãy xương", "uống thuốc gì", None
    )
    replies = [
        (1, 4, make_timestamp(9), "nghỉ ngơi", None),
        (2, 3, make_timestamp(9), None, None),
    ]
    return (
        append_to_table(input_dir, "transcripts", transcripts),
        append_to_table(input_dir, "fallback_replies", replies),
        str(input_dir / "index"),
    )


def test_transcription_retries_only_failed_calls(spark, tmp_path):
    files = {
        f"{name}.wav": make_wav_bytes(name.encode())
        for name in ("good", "hiss", "down")
    }
    input_dir = write_folder(
        tmp_path / "in",
        files | {"broken.wav": b"RIFF", "mute.wav": make_wav_bytes(b"")},
    )

    def recognize(content):
        if content.endswith(b"down"):
            raise ConnectionError("no route")
        return "sốt cao" if content.endswith(b"good") else None

    def transcribe(run_name, respond):
        transcripts_df = services.transcribe_wav_files(
            spark,
            input_dir,
            str(tmp_path / "out"),
            counting(tmp_path / run_name, respond),
        )
        return index_by_key(collect_rows(transcripts_df), "path", "text"), n_calls(
            tmp_path / run_name
        )

    final_transcripts = {"good.wav": "sốt cao"} | dict.fromkeys(
        ["hiss.wav", "mute.wav"], "Không thể nhận diện được nội dung audio"
    )
    assert transcribe("first", recognize) == (
        final_transcripts | {"down.wav": "Lỗi khi kết nối đến dịch vụ: no route"},
        4,
    )
    assert transcribe("second", lambda content: "ho khan") == (
        final_transcripts | {"down.wav": "ho khan"},
        1,
    )


def test_fallback_deduplicates_prompts_and_skips_answered_ones(spark, tmp_path, inputs):
    for run_name, expected_calls in (("first", 1), ("second", 0)):
        model = counting(tmp_path / run_name, lambda prompt: prompt.splitlines()[0])
        replies = collect_rows(
            services.generate_fallback_replies(
                spark, *inputs, str(tmp_path / "out"), model
            )
        )
        assert index_by_key(replies, "query_id", "reply") == {
            2: "Câu hỏi: gãy xương",
            3: "Câu hỏi: gãy xương",
        }
        assert n_calls(tmp_path / run_name) == expected_calls


def test_each_distinct_answer_is_synthesized_once(spark, tmp_path, inputs):
    tts_service = counting(tmp_path / "calls", lambda answer: answer.encode())
    rows = collect_rows(
        services.speak_answers(spark, *inputs, str(tmp_path / "out"), tts_service)
    )
    audio_by_query = {
        row["query_id"]: row["audio_url"]
        and (tmp_path / "out" / row["audio_url"]).read_text("utf-8")
        for row in rows
    }
    assert audio_by_query == {
        0: "uống thuốc hạ sốt",
        1: "uống thuốc hạ sốt",
        2: None,
        3: None,
        4: "nghỉ ngơi",
        5: None,
    }
    assert n_calls(tmp_path / "calls") == 2


def test_answer_wav_files_calls_all_three_services_only_on_first_run(
    spark, tmp_path, inputs
):
    utterances = {
        "a": "sốt cao",
        "_copy": "sốt cao",
        "b": "gãy xương",
        "c": "uống thuốc gì",
        "d": "đau bụng",
        "e": "",
    }
    files = {
        name: make_wav_bytes(text.encode("utf-16")) for name, text in utterances.items()
    }
    input_dir = write_folder(tmp_path / "in", files | {"broken": b"RIFF"})
    output_path = str(tmp_path / "out")

    def generate_reply(prompt):
        if "xương" not in prompt:
            raise ConnectionError("quota")
        return "bó bột"

    def synthesize_speech(answer):
        if answer == "khám tiêu hóa":
            raise ConnectionError("busy")
        return answer.encode()

    for run_name, expected_calls in (("first", [5, 2, 4]), ("second", [0, 0, 0])):
        call_dirs = [tmp_path / f"{run_name}{i}" for i in range(3)]
        stub_services = map(
            counting,
            call_dirs,
            (
                lambda content: content[44:].decode("utf-16"),
                generate_reply,
                synthesize_speech,
            ),
        )
        rows = collect_rows(
            services.answer_wav_files(
                spark, input_dir, inputs[2], output_path, *stub_services
            )
        )
        assert list(map(n_calls, call_dirs)) == expected_calls
        assert index_by_key(rows, "path", "message", "answer", "link") == {
            "a": (None, "uống thuốc hạ sốt", "L3"),
            "_copy": (None, "uống thuốc hạ sốt", "L3"),
            "b": (None, "bó bột", ""),
            "c": (None, "quota", ""),
            "d": ("Đã xảy ra lỗi: busy", None, None),
            "e": ("", None, None),
            "broken": ("Đã xảy ra lỗi: unreadable file", None, None),
        }

    responses = index_by_key(
        read_json_lines(get_current_version(spark, output_path).path("json")), "path"
    )
    assert responses.keys() == {*utterances, "broken"}
    assert [responses[path]["similarity_score"] for path in "bc"] == pytest.approx(
        [0, 0.550288], abs=1e-6
    )
    assert (tmp_path / "out" / responses["b"]["audio_url"]).read_text(
        "utf-8"
    ) == "bó bột"
