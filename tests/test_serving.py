"""Tests for serving typed and spoken questions. All transcripts and replies are synthetic."""

import json

import pytest

from askwave.functions.messages import ANSWER_FIELDS
from askwave.functions.scores import is_confident
from askwave.queries import reports, serving, streams
from tests.compare import index_by_key, collect_rows, fetch_sql_rows, get_reference_sql
from tests.tables import CORPUS, make_timestamp, packets, spoken

WEAK, WEAK_SCORE = "uống thuốc gì", 0.550288
NO_AUDIO_MESSAGE = "Không thu được âm thanh"


def test_transcript_error_markers_must_match_exactly(run):
    status_by_text = {
        None: "no_audio",
        "": "empty",
        "Không thể nhận diện được nội dung audio": "unrecognized",
        "Lỗi khi kết nối đến dịch vụ: x": "service_error",
        "không thể nhận diện": "ok",
        " ": "ok",
    }
    rows = run(serving.classify_transcripts, transcripts=spoken(*status_by_text) * 2)
    assert index_by_key(rows, "query_id", "status") == dict(
        enumerate(status_by_text.values())
    )


def test_confidence_threshold_is_inclusive(spark):
    scores_df = spark.createDataFrame(
        [(0.6,), (0.6 - 1e-12,), (0.599999,)], "score double"
    )
    served_by_score = index_by_key(
        collect_rows(scores_df.withColumn("served", is_confident("score"))),
        "score",
        "served",
    )
    assert served_by_score == {0.6: True, 0.6 - 1e-12: True, 0.599999: False}


def test_session_ends_at_first_exit_command(run):
    typed_questions = [
        (9, 1, make_timestamp(0), "\N{NO-BREAK SPACE}sốt cao\t"),
        (1, 1, make_timestamp(1), " \n"),
        (2, 1, make_timestamp(2), "đau bụng"),
        (3, 1, make_timestamp(2), " EXIT "),
        (4, 1, make_timestamp(2), "ho khan"),
        (5, None, make_timestamp(3), "exit"),
        (6, None, make_timestamp(4), "ho khan"),
        (7, 2, make_timestamp(5), None),
    ]
    rows = run(
        serving.answer_typed_questions, qa_pairs=CORPUS, typed_questions=typed_questions
    )
    assert index_by_key(rows, "query_id", "input_question") == {
        9: "sốt cao",
        2: "đau bụng",
        6: "ho khan",
    }


def test_low_confidence_match_uses_latest_fallback_result(run):
    replies = [
        (1, 0, make_timestamp(9), "ignored", None),
        (2, 1, make_timestamp(5), None, "first try failed"),
        (3, 1, make_timestamp(9), "", "beside an error"),
        (4, 2, make_timestamp(9), "loses the tie", None),
        (5, 2, make_timestamp(9), None, "quota"),
        (6, 99, make_timestamp(9), "to nobody", None),
    ]
    transcripts = spoken("sốt cao", WEAK, WEAK, WEAK, None)
    rows = run(
        serving.merge_fallback,
        qa_pairs=CORPUS,
        transcripts=transcripts,
        fallback_replies=replies * 2,
    )
    assert index_by_key(
        rows, "query_id", "route", "matched_question", "answer", "link"
    ) == {
        0: ("corpus", "sốt cao uống thuốc gì", "uống thuốc hạ sốt", "L3"),
        1: ("replied", WEAK, "", ""),
        2: ("failed", WEAK, "quota", ""),
        3: ("pending", WEAK, None, ""),
    }
    expected_scores = {0: 0.830607, 1: 0, 2: WEAK_SCORE, 3: WEAK_SCORE}
    assert index_by_key(rows, "query_id", "similarity_score") == pytest.approx(
        expected_scores, abs=1e-6
    )


def test_recording_is_answered_only_if_complete_and_transcribed(run):
    audio_packets = packets(0, [2048]) + [
        packet
        for recording_id in (1, 2, 3)
        for packet in packets(recording_id, [8192] * 39)
    ]
    transcripts = [
        *spoken("sốt cao", "Lỗi khi kết nối", None),
        (7, 1, make_timestamp(60), "sốt cao"),
    ]
    replies = [(1, 99, make_timestamp(0), "to nobody", None)]
    inputs = {
        "audio_packets": audio_packets,
        "transcripts": transcripts,
        "fallback_replies": replies,
    }
    rows = run(serving.answer_voice_requests, qa_pairs=CORPUS, **inputs)
    assert index_by_key(rows, "recording_id", "status", "message", "link") == {
        0: ("error", NO_AUDIO_MESSAGE, None),
        1: ("success", None, "L3"),
        2: ("error", NO_AUDIO_MESSAGE, None),
        3: ("pending", None, None),
    }


def test_question_does_not_reuse_its_own_replies(run):
    transcripts = [
        (1, None, make_timestamp(0), WEAK),
        (2, None, make_timestamp(50), f" {WEAK.upper()}"),
        (3, None, make_timestamp(30), WEAK),
    ]
    replies = [
        (10, 1, make_timestamp(10), "first", None),
        (11, 2, make_timestamp(20), "early", None),
        (12, 2, make_timestamp(30), "early again", None),
        (13, 1, make_timestamp(40), "", None),
    ]
    rows = run(
        serving.reuse_fallback_replies,
        qa_pairs=CORPUS,
        transcripts=transcripts,
        fallback_replies=replies,
    )
    assert index_by_key(rows, "query_id", "reply", "age_s") == {
        1: (None, None),
        2: ("first", 40),
        3: ("early", 10),
    }


def test_fallback_timeout_is_ten_minutes_inclusive(run):
    replies = [
        (1, 0, make_timestamp(600), "just in time", None),
        (2, 1, make_timestamp(602), "late", None),
        (3, 2, make_timestamp(2), None, "quota"),
    ]
    inputs = {
        "transcripts": spoken(WEAK, WEAK, WEAK, "sốt cao"),
        "fallback_replies": replies,
    }
    rows = run(streams.stream_fallback_merge, qa_pairs=CORPUS, **inputs)
    assert index_by_key(rows, "query_id", "route", "reply_id") == {
        0: ("replied", 1),
        1: ("timed_out", None),
        2: ("failed", 3),
    }


def test_median_latency_is_exact_and_non_negative(run):
    latencies = {0: -5, 1: 1, 2: 4, 3: 100}
    replies = [
        (query_id, query_id, make_timestamp(query_id + latency), "reply", None)
        for query_id, latency in latencies.items()
    ]
    replies += [replies[0], (9, 4, make_timestamp(5), None, "quota")]
    (daily_report,) = run(
        reports.fallback_service_report,
        transcripts=spoken(*[WEAK] * 6),
        fallback_replies=replies,
    )
    assert list(daily_report.values()) == [
        make_timestamp(0).date(),
        5,
        5,
        1,
        4,
        2.5,
        100,
    ]


def test_response_json_deserializes_to_final_answers(spark, data_dir):
    answers = index_by_key(
        fetch_sql_rows(get_reference_sql(serving.merge_fallback), data_dir), "query_id"
    )
    messages = index_by_key(
        fetch_sql_rows(get_reference_sql(serving.classify_transcripts), data_dir),
        "query_id",
        "message",
    )
    responses = index_by_key(
        collect_rows(serving.response_json(spark, data_dir)), "query_id", "response"
    )
    assert responses.keys() == messages.keys()
    for query_id, response in responses.items():
        expected = {"status": "error", "message": messages[query_id]}
        if query_id in answers:
            expected = {
                "status": "success",
                **{name: answers[query_id][name] for name in ANSWER_FIELDS},
            }
        assert "\n" not in response
        assert json.loads(response) == pytest.approx(expected)
