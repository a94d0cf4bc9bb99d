"""Tests that matching releases scratch tables and shuffle files after use. Questions and replies are synthetic."""

import random
from posixpath import dirname

import pytest

from askwave.jobs.training import train_from_csv
from askwave.operators.index import fit_index
from askwave.plans.scratch import new_scratch_path, scratch_scope
from askwave.queries import inputs, reports, serving, streams
from askwave.sources.storage import StoragePath
from askwave.sources.tables import QA_PAIRS
from tests.compare import index_by_key, collect_rows
from tests.scratch import no_shuffle_left, collect_with_scratch_row_count
from tests.tables import (
    CORPUS,
    HELD_OUT,
    make_timestamp,
    spoken,
    typed,
    write_folder,
    write_tables,
)

# Confident matches for pairs 3 and 2, then a low-confidence match for pair 3 that appears twice.
QUESTIONS = ("sốt cao", "đau bụng", "uống thuốc gì", "uống thuốc gì")
N_PAIRS, ANSWER_BYTES = 200, 5_000


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        qa_pairs=CORPUS + HELD_OUT,
        qa_edits=[
            (
                1,
                3,
                make_timestamp(0),
                False,
                "sốt cao uống thuốc gì",
                "chườm mát",
                "L3",
                "fever",
            )
        ],
        typed_questions=typed(*QUESTIONS),
        transcripts=spoken(*QUESTIONS, None),
        fallback_replies=[(1, 2, make_timestamp(2.5), "hỏi bác sĩ", None)],
        model_results=[],
        page_links=[("L1", "L3")],
        source_pages=[("L1",)],
    )


@pytest.fixture(scope="module")
def long_answers(spark, tmp_path_factory):
    """Return Q&A pairs with long answers, randomized so that they compress poorly."""
    rng = random.Random(0)
    pairs = [
        (n, f"about word{n}", rng.randbytes(ANSWER_BYTES).hex(), "page", None)
        for n in range(N_PAIRS)
    ]
    return QA_PAIRS.load(
        spark, write_tables(tmp_path_factory.mktemp("long"), qa_pairs=pairs)
    )


@pytest.fixture(scope="module")
def index_path(spark, tables) -> str:
    return inputs.saved_index(spark, tables)


@pytest.fixture
def served(spark, tables, index_path, monkeypatch):
    """Return a function that collects a query using the saved index and asserts that no shuffle files leak."""

    def run_query(query) -> list[dict]:
        monkeypatch.setattr(f"{query.__module__}.saved_index", lambda *_: index_path)
        with no_shuffle_left(spark):
            result_df = query(spark, tables)
        assert result_df.sparkSession is spark
        return collect_rows(result_df)

    return run_query


def collect_and_assert_cleanup(spark, query, tables_dir) -> list[dict]:
    """Collect a query's rows and assert that only its result remains on disk."""
    with no_shuffle_left(spark):
        rows, n_scratch_rows = collect_with_scratch_row_count(
            spark, lambda: query(spark, tables_dir)
        )
        assert n_scratch_rows == len(rows)
    return rows


def test_answer_transcripts_cleans_up_shuffles(served):
    responses = served(serving.answer_transcripts)
    assert index_by_key(responses, "query_id", "link") == {
        0: "L3",
        1: "L2",
        2: "L3",
        3: "L3",
        4: None,
    }


def test_index_save_and_daily_report_clean_up_shuffles(spark, tables):
    with no_shuffle_left(spark):
        (report,) = collect_rows(reports.daily_service_report(spark, tables))
    assert [
        report[name] for name in ("n_unusable", "n_corpus", "n_replied", "n_pending")
    ] == [1, 2, 1, 1]


def test_typed_question_micro_batch_cleans_up_shuffles(served):
    assert index_by_key(
        served(streams.stream_typed_questions), "query_id", "qa_id"
    ) == {0: 3, 1: 2, 2: 3, 3: 3}


def test_fallback_requests_cleans_up_shuffles(served):
    assert index_by_key(served(serving.fallback_requests), "query_id").keys() == {2, 3}


def test_generate_fallback_replies_cleans_up_shuffles(served):
    assert index_by_key(
        served(serving.generate_fallback_replies), "query_id", "error"
    ) == {3: "not recorded"}


def test_response_json_cleans_up_shuffles(served):
    statuses = index_by_key(served(serving.response_json), "query_id", "status")
    assert statuses == dict.fromkeys(range(4), "success") | {4: "error"}


def test_unsaved_index_does_not_copy_answers(spark, long_answers):
    with scratch_scope(spark):
        index = fit_index(long_answers)
        assert (
            0
            < StoragePath(spark, dirname(new_scratch_path(spark, "any"))).size()
            < N_PAIRS * ANSWER_BYTES / 10
        )
        assert index_by_key(
            collect_rows(index.rows), "qa_id", "answer"
        ) == index_by_key(collect_rows(long_answers), "qa_id", "answer")


def test_link_usage_cleans_up_intermediate_tables(spark, tables):
    usage = collect_and_assert_cleanup(spark, reports.link_usage, tables)
    assert index_by_key(usage, "link", "n_served") == {
        "L1": 0,
        "L2": 1,
        "L3": 1,
        "L4": 0,
        "L5": 0,
    }


def test_fit_index_cleans_up_shuffles(spark, long_answers):
    with no_shuffle_left(spark):
        assert fit_index(long_answers).n_rows == N_PAIRS


def test_reuse_fallback_replies_cleans_up_intermediate_tables(spark, tables):
    reusable_replies = collect_and_assert_cleanup(
        spark, serving.reuse_fallback_replies, tables
    )
    assert index_by_key(reusable_replies, "query_id", "reply_id") == {2: None, 3: 1}


def test_train_from_csv_cleans_up_shuffles(spark, tmp_path):
    lines = ["question,answer,link", *(",".join(pair[1:4]) for pair in CORPUS)]
    csv_dir = write_folder(tmp_path / "csv", {"pairs.csv": "\n".join(lines).encode()})
    with no_shuffle_left(spark):
        (summary,) = collect_rows(
            train_from_csv(spark, csv_dir, str(tmp_path / "model"))
        )
    assert (summary["n_train"], summary["n_test"]) == (4, 1)
