"""Tests that the built-in queries match their DuckDB reference SQL and their models meet quality thresholds."""

import zlib
from collections import Counter

import numpy as np
import pytest

from askwave.llm import queries
from askwave.plans.scratch import materialize
from tests.compare import (
    assert_matches_sql,
    connect,
    index_by_key,
    collect_rows,
    fetch_sql_rows,
    get_reference_sql,
)


def collect_verified_rows(query, spark, data_dir) -> list[dict]:
    """Verify the columns covered by the query's reference SQL, then return the full result rows."""
    result = materialize(query(spark, data_dir), "result")
    with connect(data_dir) as connection:
        columns = connection.sql(get_reference_sql(query)).columns
    assert result.columns[: len(columns)] == columns
    assert_matches_sql(result.select(*columns), get_reference_sql(query), data_dir)
    return collect_rows(result)


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.duplicate_groups, queries.benchmark_overlap],
)
def test_exact_queries_match_reference_sql(spark, data_dir, query):
    assert collect_verified_rows(query, spark, data_dir)


def test_url_rules_take_precedence_and_templates_block_only_spam_hosts(spark, data_dir):
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in collect_verified_rows(queries.url_verdicts, spark, data_dir):
        if row["rule"]:
            assert row["verdict"] == verdict_by_rule[row["rule"]]
        elif not any(word in row["host"] for word in queries.SPAM_WORDS):
            assert row["verdict"] == "allow"


def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    held_out = [
        row
        for row in collect_verified_rows(queries.document_likelihoods, spark, data_dir)
        if row["held_out"]
    ]
    gain = sum(row["score"] - row["base_score"] for row in held_out) / sum(
        row["n_tokens"] for row in held_out
    )
    assert gain > 0.2


def test_source_totals_are_within_half_a_document_of_target(spark, data_dir):
    rows = collect_verified_rows(queries.source_mix, spark, data_dir)
    sampled_size = Counter()
    max_doc_size = Counter()
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_size[row["source"]] += row["taken"]
        max_doc_size[row["source"]] = max(max_doc_size[row["source"]], row["size"])
    assert all(
        abs(sampled_size[row["source"]] - row["target"])
        <= max_doc_size[row["source"]] / 2
        for row in rows
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = index_by_key(fetch_sql_rows("FROM documents", data_dir), "doc_id")
    predictions = index_by_key(
        collect_rows(queries.document_languages(spark, data_dir)), "doc_id"
    )
    assert predictions.keys() == docs.keys()
    is_correct = []
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, docs[doc_id]["text"] or "")
        )
        assert 0 <= row["score"] <= 1
        if row["held_out"] and docs[doc_id]["lang"] and row["lang_pred"] != "und":
            is_correct.append(
                row["lang_pred"] == docs[doc_id]["lang"] and not row["rejected"]
            )
    assert np.mean(is_correct) >= 0.98


def test_quality_predictions_match_unseen_labels(spark, data_dir):
    keep_by_id = index_by_key(
        collect_rows(queries.document_quality(spark, data_dir)), "doc_id", "keep"
    )
    labelled = fetch_sql_rows(
        "FROM labels JOIN documents USING (doc_id) WHERE text IS NOT NULL", data_dir
    )
    retention_rate = {
        label: np.mean(
            [keep_by_id[row["doc_id"]] for row in labelled if row["quality"] == label]
        )
        for label in (0, 1)
    }
    assert retention_rate[1] >= 0.98
    assert retention_rate[0] <= 0.1


def test_sharding_preserves_all_documents(spark, data_dir):
    assert_matches_sql(
        queries.sharded_documents(spark, data_dir).drop("shard"),
        "FROM documents",
        data_dir,
    )
