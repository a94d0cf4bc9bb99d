"""Tests that streaming output matches the batch result despite restarts, late data and duplicates."""

import numpy as np
import pyarrow as pa
import pytest

from askwave.queries import streams_sql
from askwave.queries.inputs import saved_index
from askwave.streaming import answers, corpus, frames, monitors, recordings, typed
from askwave.streaming.runner import Pace
from tests.compare import assert_matches_sql, index_by_key, collect_rows
from tests.tables import make_timestamp, given, append_to_table

N_BATCHES = 3


def split_batches_with_duplicates(
    table: pa.Table, batch_ids: np.ndarray
) -> list[pa.Table]:
    """Split a table into batches, duplicating every fifth row in all subsequent batches."""
    duplicate_mask = np.arange(len(table)) % 5 == 0
    return [
        table.filter((batch_ids == n) | ((batch_ids < n) & duplicate_mask))
        for n in range(N_BATCHES)
    ]


def make_out_of_order_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    table = given(data_dir, table_name)
    return split_batches_with_duplicates(
        table, np.random.default_rng(len(table)).integers(N_BATCHES, size=len(table))
    )


def make_arrival_order_batches(data_dir: str) -> list[pa.Table]:
    """Split audio packets so that each batch contains the next sequence range of every recording."""
    table = given(data_dir, "audio_packets")
    seq_percentile = (
        table.select(["recording_id", "seq"])
        .to_pandas()
        .groupby("recording_id")
        .seq.rank("dense", pct=True)
    )
    return split_batches_with_duplicates(
        table, np.ceil(seq_percentile.to_numpy() * N_BATCHES) - 1
    )


@pytest.fixture(scope="module")
def index_path(spark, data_dir):
    return saved_index(spark, data_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_buffered_bytes_and_frame_numbers_survive_restarts(
    spark, data_dir, tmp_path, output
):
    for batch in make_arrival_order_batches(data_dir):
        frames.emit_frames(
            spark, append_to_table(tmp_path, "audio_packets", batch), output
        ).awaitTermination()
    frames_df = frames.get_frame_log(spark, output).read()
    checksums_df = frames_df.selectExpr(
        "recording_id", "frame_no", "ts", "md5(pcm) AS pcm_md5"
    )
    assert_matches_sql(checksums_df, streams_sql.STREAM_FRAMES, data_dir)


def test_open_recordings_survive_restarts_and_complete_ones_are_exported_early(
    spark, data_dir, tmp_path, output
):
    for batch in make_arrival_order_batches(data_dir):
        recordings.record_stream(
            spark, append_to_table(tmp_path, "audio_packets", batch), output
        ).awaitTermination()
    n_complete_before_close = (
        recordings.read_exported_recordings(spark, output).where("complete").count()
    )
    for _ in range(2):
        recordings.close_open_recordings(spark, output)

    exported_df = recordings.read_exported_recordings(spark, output)
    assert_matches_sql(
        exported_df.drop("file_name", "file_bytes", "file_md5"),
        streams_sql.STREAM_RECORDINGS,
        data_dir,
    )
    assert exported_df.where("complete").count() == n_complete_before_close
    file_sizes = {
        file.name: file.stat().st_size for file in (tmp_path / "out" / "wav").iterdir()
    }
    assert file_sizes == {
        row["file_name"]: row["file_bytes"] for row in collect_rows(exported_df)
    }


def test_each_transcript_is_answered_once(
    spark, data_dir, tmp_path, index_path, output
):
    for batch in make_out_of_order_batches(data_dir, "transcripts"):
        answers.serve_transcripts(
            spark, append_to_table(tmp_path, "transcripts", batch), index_path, output
        ).awaitTermination()
    responses_df = answers.get_response_log(spark, output).read()
    assert_matches_sql(
        responses_df.drop("status", "input_question"),
        streams_sql.STREAM_ANSWERS,
        data_dir,
    )
    assert (
        answers.get_fallback_request_log(spark, output).read().count()
        == responses_df.where("route = 'fallback'").count()
    )


def test_replies_join_to_questions_regardless_of_arrival_order(
    spark, data_dir, tmp_path, index_path, output
):
    for transcripts, replies in zip(
        make_out_of_order_batches(data_dir, "transcripts"),
        make_out_of_order_batches(data_dir, "fallback_replies"),
    ):
        input_paths = append_to_table(
            tmp_path, "transcripts", transcripts
        ), append_to_table(tmp_path, "fallback_replies", replies)
        answers.settle_fallbacks(
            spark, *input_paths, index_path, output
        ).awaitTermination()
    fallback_answers_df = answers.get_fallback_answers_table(spark, output).read()
    columns = "query_id", "route", "reply_id", "answer", "similarity_score"
    assert_matches_sql(
        fallback_answers_df.select(*columns),
        streams_sql.STREAM_FALLBACK_MERGE,
        data_dir,
    )


def test_late_packets_are_counted_in_their_event_time_window(
    spark, data_dir, tmp_path, output
):
    for batch in make_out_of_order_batches(data_dir, "audio_packets"):
        monitors.monitor_packet_rates(
            spark, append_to_table(tmp_path, "audio_packets", batch), output
        ).awaitTermination()
    assert_matches_sql(
        monitors.get_packet_rates_table(spark, output).read(),
        streams_sql.STREAM_PACKET_RATES,
        data_dir,
    )


def test_late_transcripts_are_counted_in_their_event_time_window(
    spark, data_dir, tmp_path, output
):
    for batch in make_out_of_order_batches(data_dir, "transcripts"):
        monitors.monitor_transcripts(
            spark, append_to_table(tmp_path, "transcripts", batch), output
        ).awaitTermination()
    statuses_df = monitors.get_transcript_statuses_table(spark, output).read()
    assert_matches_sql(statuses_df, streams_sql.STREAM_TRANSCRIPT_STATUS, data_dir)


def test_late_edit_does_not_overwrite_newer_edit(spark, data_dir, tmp_path, output):
    for batch in make_out_of_order_batches(data_dir, "qa_edits"):
        edits_path = append_to_table(tmp_path, "qa_edits", batch)
        corpus.follow_corpus_edits(
            spark, f"{data_dir}/qa_pairs.parquet", edits_path, output
        ).awaitTermination()
    corpus_df = corpus.read_current_corpus(spark, output).select(
        "qa_id", "question_processed", "answer", "link", "edit_id"
    )
    assert_matches_sql(corpus_df, streams_sql.STREAM_CORPUS_EDITS, data_dir)


def test_late_exit_retracts_later_answers_and_persists_across_restarts(
    spark, tmp_path, index_path, output
):
    batches = [
        (
            [
                (1, 7, make_timestamp(1), "sốt"),
                (2, 7, make_timestamp(5), "ho"),
                (3, 7, make_timestamp(9), "ho"),
                (4, None, make_timestamp(0), "exit"),
            ],
            {1, 2, 3},
        ),
        (
            [
                (5, 7, make_timestamp(6), " EXIT"),
                (6, 7, make_timestamp(7), "ho"),
                (7, None, make_timestamp(7), "ho"),
                (8, 8, make_timestamp(7), " "),
            ],
            {1, 2, 7},
        ),
        (
            [
                (9, 7, make_timestamp(8), "exit"),
                (10, 7, make_timestamp(7), "ho"),
                (11, 7, make_timestamp(0), "ho"),
            ],
            {1, 2, 7, 11},
        ),
        ([(12, 7, make_timestamp(1), "exit")], {1, 7, 11}),
    ]
    for typed_questions, expected_query_ids in batches:
        input_path = append_to_table(tmp_path, "typed_questions", typed_questions)
        typed.answer_typed_stream(
            spark, input_path, index_path, output
        ).awaitTermination()
        assert (
            index_by_key(
                collect_rows(typed.read_typed_answers(spark, output)), "query_id"
            ).keys()
            == expected_query_ids
        )


def test_drops_only_rows_older_than_watermark(spark, tmp_path, output):
    for hours in ([0, 10], [1, 9, 10]):
        input_path = append_to_table(
            tmp_path,
            "transcripts",
            [(hour, None, make_timestamp(3_600 * hour), "ho") for hour in hours],
        )
        monitors.monitor_transcripts(
            spark, input_path, output, Pace(lateness="2 hours")
        ).awaitTermination()
    counts = index_by_key(
        collect_rows(monitors.get_transcript_statuses_table(spark, output).read()),
        "window_start",
        "n_ok",
    )
    assert counts == {make_timestamp(3_600 * hour): 1 for hour in (0, 9, 10)}
