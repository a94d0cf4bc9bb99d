"""Tests for job side outputs and rerun behavior. All texts are synthetic."""

import pytest

from askwave.jobs import audio, learning, ranking, serving, training
from askwave.sources.tables import PAGE_LINKS
from askwave.sources.versions import get_current_version
from tests.compare import read_json_lines, index_by_key, collect_rows
from tests.tables import (
    CORPUS,
    HELD_OUT,
    make_timestamp,
    append_to_table,
    links,
    packets,
    spoken,
    typed,
)

WEAK, WEAK_SCORE = "uống thuốc gì", 0.550288
SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def index_path(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("index")
    training.index_corpus(
        spark, append_to_table(base_dir, "qa_pairs", CORPUS), str(base_dir / "index")
    )
    return str(base_dir / "index")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_voice_job_writes_scored_prompts_and_one_json_line_per_response(
    spark, tmp_path, index_path, output
):
    input_paths = (
        append_to_table(
            tmp_path,
            "audio_packets",
            [
                packet
                for recording_id in range(5)
                for packet in packets(recording_id, [4096])
            ],
        ),
        append_to_table(tmp_path, "transcripts", spoken("sốt cao", WEAK, WEAK, None)),
        append_to_table(
            tmp_path, "fallback_replies", [(1, 1, make_timestamp(9), "nghỉ ngơi", None)]
        ),
    )
    for _ in range(2):
        responses = collect_rows(
            serving.answer_voice_requests(
                spark, *input_paths, index_path, output, seconds=0.128
            )
        )
    assert index_by_key(responses, "recording_id", "similarity_score")[1] == 0

    version = get_current_version(spark, output)
    prompts = index_by_key(collect_rows(version.read("prompts")), "query_id")
    requests_df = serving.request_fallbacks(
        spark, input_paths[1], index_path, str(tmp_path / "requests")
    )
    assert prompts == index_by_key(collect_rows(requests_df), "query_id")
    assert [row["similarity_score"] for row in prompts.values()] == pytest.approx(
        [WEAK_SCORE] * 2, abs=1e-6
    )
    statuses = index_by_key(
        read_json_lines(version.path("json")), "recording_id", "status"
    )
    assert statuses == {0: "success", 1: "success", 2: "success", 3: "error"}
    assert len(list((tmp_path / "out" / "wav").iterdir())) == 5


def test_recording_duration_applies_to_wav_files_and_both_reports(
    spark, tmp_path, output
):
    packets_path = append_to_table(
        tmp_path,
        "audio_packets",
        packets(1, [2048] * 9 + [4096] + [2048] * 4 + [100] * 9 + [2048] * 9),
    )
    for _ in range(2):
        (recording,) = collect_rows(
            audio.record_wav_files(spark, packets_path, output, seconds=1)
        )
    assert (recording["n_frames"], recording["complete"]) == (15, True)
    assert [file.stat().st_size for file in (tmp_path / "out" / "wav").iterdir()] == [
        44 + 15 * 2048
    ]
    version = get_current_version(spark, output)
    assert index_by_key(
        collect_rows(version.read("progress")),
        "frames_done",
        "target_frames",
        "elapsed_s",
    ) == {10: (15, 9 / 16)}
    assert index_by_key(
        collect_rows(version.read("irregular_packets")), "seq", "n_bytes"
    ) == {9: 4096}


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (serving.answer_typed_questions, "typed_questions", typed),
        (serving.answer_transcripts, "transcripts", spoken),
    ],
)
def test_answer_jobs_are_idempotent(
    spark, tmp_path, index_path, output, job, table, rows
):
    questions_path = append_to_table(tmp_path, table, rows("sốt cao"))
    for _ in range(2):
        assert index_by_key(
            collect_rows(job(spark, questions_path, index_path, output)),
            "query_id",
            "link",
        ) == {0: "L3"}


def test_merge_updates_pending_and_failed_rows_without_reverting_replies(
    spark, tmp_path, index_path, output
):
    transcripts_path = append_to_table(tmp_path, "transcripts", spoken(WEAK, WEAK))
    early_path = append_to_table(
        tmp_path / "early",
        "fallback_replies",
        [(1, 0, make_timestamp(5), None, "quota")],
    )
    later_path = append_to_table(
        tmp_path / "later",
        "fallback_replies",
        [(2, 0, make_timestamp(9), "a", None), (3, 1, make_timestamp(9), "b", None)],
    )
    for replies_path, routes in (
        (early_path, ["failed", "pending"]),
        (later_path, ["replied"] * 2),
        (early_path, ["replied"] * 2),
    ):
        rows = collect_rows(
            serving.merge_final_answers(
                spark, transcripts_path, replies_path, index_path, output
            )
        )
        assert index_by_key(rows, "query_id", "route") == dict(enumerate(routes))


def test_daily_report_overwrites_only_days_in_input(
    spark, tmp_path, index_path, output
):
    replies_path = append_to_table(tmp_path, "fallback_replies", [])
    for name, days in (("first", [0, 1, 1, 1]), ("second", [1, 1, 2])):
        transcripts = [
            (query_id, None, make_timestamp(day * SECONDS_PER_DAY), WEAK)
            for query_id, day in enumerate(days)
        ]
        report_df = serving.report_days(
            spark,
            append_to_table(tmp_path / name, "transcripts", transcripts),
            replies_path,
            index_path,
            output,
        )
    assert index_by_key(collect_rows(report_df), "day", "n_requests") == {
        make_timestamp(day * SECONDS_PER_DAY).date(): n
        for day, n in enumerate([1, 2, 1])
    }


def test_merge_ignores_replayed_and_stale_edits(spark, tmp_path, output):
    pairs_path = append_to_table(tmp_path, "qa_pairs", CORPUS[:2])
    newer_path = append_to_table(
        tmp_path / "newer",
        "qa_edits",
        [(1, 1, make_timestamp(9), True, None, None, None, None)],
    )
    older_path = append_to_table(
        tmp_path / "older",
        "qa_edits",
        [(2, 1, make_timestamp(5), False, "q", "a", "l", None)],
    )
    for edits_path in (newer_path, newer_path, older_path):
        assert index_by_key(
            collect_rows(
                training.merge_corpus_edits(spark, pairs_path, edits_path, output)
            ),
            "qa_id",
            "link",
        ) == {2: "L2"}


def test_rank_update_rerun_preserves_previous_ranks(spark, tmp_path, output):
    ranking.start_rank_table(
        spark, append_to_table(tmp_path, "page_links", links("AB")), "A", output
    )
    updated_links_df = PAGE_LINKS.read(
        spark, append_to_table(tmp_path, "page_links", links("AC"))
    )
    for _ in range(2):
        rows = collect_rows(ranking.update_rank_table(updated_links_df, output))
        assert index_by_key(rows, "page", "previous_rank") == pytest.approx(
            {"A": 0.15, "B": 0.1275, "C": None}
        )
        assert index_by_key(rows, "page", "rank") == pytest.approx(
            {"A": 0.15, "B": 0.06375, "C": 0.06375}
        )


def test_topic_accuracy_is_stored(spark, tmp_path, output):
    held_out = [HELD_OUT[0], (*HELD_OUT[1][:4], "head"), HELD_OUT[2]]
    learning.learn_topics(
        spark,
        append_to_table(tmp_path, "qa_pairs", CORPUS + held_out),
        str(tmp_path / "model"),
        output,
    )
    assert collect_rows(get_current_version(spark, output).read("accuracy")) == [
        {"n_labelled": 2, "accuracy": 0.5}
    ]


def test_clusters_are_stored_with_size_and_top_terms(
    spark, tmp_path, index_path, output
):
    transcripts_path = append_to_table(
        tmp_path,
        "transcripts",
        spoken("gãy xương gãy", "Gãy xương gãy", "mất ngủ", "sốt cao"),
    )
    learning.find_unanswered_themes(
        spark, transcripts_path, index_path, output, n_clusters=2
    )
    clusters = collect_rows(get_current_version(spark, output).read("clusters"))
    assert index_by_key(clusters, "n_questions", "top_terms") == {
        2: ["gãy", "xương"],
        1: ["mất", "ngủ"],
    }
