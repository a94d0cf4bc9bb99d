"""Tests that stored results remain consistent when a job is interrupted or rerun."""

from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from askwave.jobs import training
from askwave.plans.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from askwave.queries import corpus_sql
from askwave.sources import files
from askwave.sources.batch_log import BatchLog
from askwave.sources.index_store import load_index
from askwave.sources.keyed_table import COMPACTION_SEGMENTS, KeyedTable
from askwave.sources.storage import StoragePath
from askwave.sources.versions import get_current_version, new_version, publish
from tests.compare import assert_matches_sql, index_by_key, collect_rows
from tests.tables import CORPUS, given, append_to_table, write_folder


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_tables_use_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[4]"])
def test_missing_checkpoint_dir_raises_without_local_fallback(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, {}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_path = StoragePath(
            spark, materialize(spark.range(3), "inside").inputFiles()[0]
        )
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    publish(spark.range(1), path, "rows")
    with pytest.raises(InterruptedError), new_version(spark, path) as version:
        version.write("rows", spark.range(2))
        raise InterruptedError
    assert get_current_version(spark, path).read("rows").count() == 1
    publish(spark.range(3), path, "rows")
    assert get_current_version(spark, path).read("rows").count() == 3


def test_merge_keeps_latest_row_per_key_and_writes_only_incoming_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=["id"], order=["revision"])
    schema = "id bigint, revision bigint, text string"
    table.merge(
        spark.createDataFrame(
            [(1, 5, "kept"), (2, None, "replaced"), (11, 1, "elsewhere")], schema
        )
    )
    for _ in range(2):
        table.merge(
            spark.createDataFrame(
                [(1, 4, "stale"), (2, 1, "newer"), (3, 1, "added")], schema
            )
        )
    assert index_by_key(collect_rows(table.read()), "id", "text") == {
        1: "kept",
        2: "newer",
        3: "added",
        11: "elsewhere",
    }
    assert get_current_version(spark, str(tmp_path)).facts["segments"] == {
        "v000001": 3,
        "v000002": 3,
        "v000003": 3,
    }
    lookup_keys_df = spark.createDataFrame([(2,), (2,), (11,), (99,)], "id bigint")
    assert index_by_key(
        collect_rows(table.read_matching(lookup_keys_df)), "id", "text"
    ) == {2: "newer", 11: "elsewhere"}


def test_merge_writes_incrementally_and_compacts_only_small_segments(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=["id"])
    written_row_counts = []
    table.merge(spark.range(8_000).selectExpr("id", "0 AS batch"))
    for batch_id in range(1, COMPACTION_SEGMENTS + 2):
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.merge(
            spark.range(50).selectExpr(
                f"id * 100 + {batch_id % 4} AS id", f"{batch_id} AS batch"
            )
        )
        written_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in set(tmp_path.rglob("*.parquet")) - existing_files
            )
        )
    assert written_row_counts == [50] * (COMPACTION_SEGMENTS - 1) + [50 + 200, 50]
    assert list(
        get_current_version(spark, str(tmp_path)).facts["segments"].values()
    ) == [8_000, 200, 50]
    assert Counter(row["batch"] for row in collect_rows(table.read())) == {
        0: 7_800,
        6: 50,
        7: 50,
        8: 50,
        9: 50,
    }


@pytest.mark.parametrize("entries_per_task", [1, files.ENTRIES_PER_TASK])
def test_files_with_hidden_or_special_names_round_trip(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(files, "ENTRIES_PER_TASK", entries_per_task)
    names = [
        "_a.wav",
        ".a.wav",
        "_dir/a.csv",
        "10:30.csv",
        "x=1/.b/[c] %20*.gz",
        "é#?.wav",
    ]
    contents = {name: name.encode() for name in names} | {"empty": b""}
    files_df = files.read_files(spark, write_folder(tmp_path / "in", contents))
    assert index_by_key(collect_rows(files_df), "path", "content") == contents
    collect_rows(files.write_files(files_df, str(tmp_path / "out")))
    assert (
        index_by_key(
            collect_rows(files.read_files(spark, str(tmp_path / "out"))),
            "path",
            "content",
        )
        == contents
    )


def test_job_cleans_up_scratch_tables(spark, tmp_path):
    scratch_dir = StoragePath(
        spark, new_scratch_path(spark, "unused").rpartition("/")[0]
    )
    initial_entries = scratch_dir.children()
    training.index_corpus(
        spark, append_to_table(tmp_path, "qa_pairs", CORPUS), str(tmp_path / "index")
    )
    assert sorted(scratch_dir.children()) == sorted(initial_entries)


def test_batch_log_add_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().count() == 0
    for batch_id in (0, 1, 1):
        log.add(batch_id, spark.range(2))
    assert (log.read().count(), log.next_number()) == (4, 2)


def test_loading_missing_or_corrupt_index_raises(spark, tmp_path):
    path = str(tmp_path / "index")
    with pytest.raises(FileNotFoundError):
        load_index(spark, path)
    training.index_corpus(spark, append_to_table(tmp_path, "qa_pairs", CORPUS), path)
    assert load_index(spark, path).n_rows == 5
    next((tmp_path / "index").glob("*/question_vocabulary/*.parquet")).write_bytes(b"")
    with pytest.raises(FileNotFoundError, match="incomplete"):
        load_index(spark, path)


def test_index_refresh_with_late_and_duplicate_edits_matches_full_rebuild(
    spark, data_dir, tmp_path
):
    edits = given(data_dir, "qa_edits").sort_by([("ts", "descending")])
    path = str(tmp_path / "index")
    training.index_corpus(spark, f"{data_dir}/qa_pairs.parquet", path)
    for name, batch in (
        ("newer", edits[: len(edits) // 2]),
        ("older", edits[len(edits) // 3 :]),
    ):
        training.refresh_saved_index(
            spark, append_to_table(tmp_path / name, "qa_edits", batch), path
        )
    assert_matches_sql(
        load_index(spark, path).weights().drop("plain_weight"),
        corpus_sql.REFRESH_INDEX,
        data_dir,
    )
