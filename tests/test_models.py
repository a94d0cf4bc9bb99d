"""Tests for the trained models, using held-out data or reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from askwave.functions.text import text_key
from askwave.models import dense, topics
from askwave.operators.corpus import train_test_split
from askwave.operators.index import fit_index
from askwave.operators.matching import build_question_vectors
from askwave.queries import evaluation_sql, models
from askwave.queries.common_sql import SPOKEN_MATCHES, cleaned, terms
from askwave.sources.tables import QA_PAIRS
from tests.compare import index_by_key, collect_rows, fetch_sql_rows
from tests.scratch import collect_with_scratch_row_count
from tests.tables import CORPUS, HELD_OUT, write_tables


def unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True).clip(1e-12)


def weak_question_vectors(tables_dir: str) -> tuple[list[int], np.ndarray]:
    sql = f"""
        WITH {SPOKEN_MATCHES}
        SELECT query_id, {terms(cleaned("text"))} AS terms FROM best WHERE NOT confident"""
    term_counts_by_query = {
        row["query_id"]: Counter(row["terms"])
        for row in fetch_sql_rows(sql, tables_dir)
        if row["terms"]
    }
    vocabulary = sorted(set().union(*term_counts_by_query.values()))
    counts = np.array(
        [
            [term_counts[term] for term in vocabulary]
            for term_counts in term_counts_by_query.values()
        ]
    )
    return list(term_counts_by_query), unit(
        counts * (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1)
    )


def test_confidence_is_monotonic_in_score_and_calibrated(spark, tables_dir):
    rows = sorted(
        collect_rows(models.learn_match_confidence(spark, tables_dir)),
        key=lambda row: row["score"],
    )
    expected_rows = fetch_sql_rows(evaluation_sql.EVALUATE_PREDICTIONS, tables_dir)
    assert index_by_key(rows, "qa_id", "is_correct") == index_by_key(
        expected_rows, "qa_id", "is_correct"
    )
    confidence, is_correct = (
        np.array([row[name] for row in rows], float)
        for name in ("confidence", "is_correct")
    )
    assert (np.diff([0, *confidence, 1]) >= -1e-12).all()
    assert confidence.mean() == pytest.approx(is_correct.mean(), abs=0.02)
    assert np.square(confidence - is_correct).mean() < is_correct.var()


def test_topic_model_meets_minimum_accuracy_on_test_split(spark, tables_dir):
    rows = collect_rows(models.learn_question_topics(spark, tables_dir))
    train_labels = {row["topic"] for row in rows if row["split"] == "train"} - {None}
    assert {row["predicted_topic"] for row in rows} <= train_labels
    test_rows = [
        row for row in rows if row["split"] == "test" and row["topic"] is not None
    ]
    assert (
        np.mean([row["predicted_topic"] == row["topic"] for row in test_rows]) >= 0.75
    )


def test_out_of_vocabulary_question_gets_most_frequent_topic(spark, tmp_path):
    rows = collect_rows(
        models.learn_question_topics(
            spark, write_tables(tmp_path, qa_pairs=CORPUS + HELD_OUT)
        )
    )
    predictions = index_by_key(
        [row for row in rows if row["split"] == "test"], "qa_id", "predicted_topic"
    )
    assert predictions == {8: "fever", 19: "belly", 26: "head"}


def test_clustering_converges_and_beats_single_cluster_baseline(spark, tables_dir):
    query_ids, vectors = weak_question_vectors(tables_dir)
    assignments = index_by_key(
        collect_rows(models.cluster_unanswered_questions(spark, tables_dir)), "query_id"
    )
    assert assignments.keys() == set(query_ids)
    membership = np.eye(20)[
        [assignments[query_id]["cluster"] for query_id in query_ids]
    ]
    similarities = vectors @ unit(membership.T @ vectors).T
    assigned_similarities = (similarities * membership).sum(axis=1)
    assert [
        assignments[query_id]["similarity"] for query_id in query_ids
    ] == pytest.approx(assigned_similarities.tolist())
    assert np.mean(similarities.max(axis=1) <= assigned_similarities + 0.01) >= 0.95
    assert (
        assigned_similarities.mean()
        >= 1.5 * (vectors @ unit(vectors.sum(axis=0))).mean()
    )


def test_dense_retrieval_retains_most_of_sparse_accuracy(spark, tables_dir):
    sparse_matches = index_by_key(
        fetch_sql_rows(evaluation_sql.EVALUATE_PREDICTIONS, tables_dir), "qa_id"
    )
    dense_matches = index_by_key(
        collect_rows(models.learn_dense_retrieval(spark, tables_dir)), "qa_id"
    )
    assert dense_matches.keys() == sparse_matches.keys()
    for qa_id, row in dense_matches.items():
        assert -1 <= row["score"] <= 1
        assert (row["matched_qa_id"] is None) == (sparse_matches[qa_id]["score"] == 0)
    n_dense_correct, n_sparse_correct = (
        sum(row["is_correct"] for row in matches.values())
        for matches in (dense_matches, sparse_matches)
    )
    assert n_dense_correct >= 0.75 * n_sparse_correct


def test_dense_search_matches_brute_force(spark, data_dir):
    train_df, test_df = train_test_split(QA_PAIRS.load(spark, data_dir))
    index = fit_index(train_df)
    dense_index = dense.fit_dense_index(index)
    features_df = dense._hash_features(
        build_question_vectors(test_df, index, "question"), "query"
    )
    matches_df = dense.find_dense_matches(
        test_df, "question", index, dense_index
    ).withColumn("query", text_key("question"))
    matches = matches_df.join(
        features_df.select("query", dense._embed_features(dense_index.projection)),
        "query",
    ).toArrow()
    candidates = dense_index.vectors.toArrow().sort_by("id")

    query_vectors, candidate_vectors = (
        unit(np.array(table["vector"].to_pylist(), float))
        for table in (matches, candidates)
    )
    similarities = query_vectors @ candidate_vectors.T
    assert matches.num_rows > 100
    assert matches["score"].to_pylist() == pytest.approx(
        similarities.max(axis=1).tolist()
    )
    assert (
        matches["matched_qa_id"].to_pylist()
        == candidates["id"].take(similarities.round(9).argmax(axis=1)).to_pylist()
    )


def test_queries_are_not_materialized_per_region(spark, data_dir):
    train_df, _ = train_test_split(QA_PAIRS.load(spark, data_dir))
    index = fit_index(train_df)
    dense_index = dense.fit_dense_index(index)
    queries_df = dense_index.vectors.selectExpr(
        "key AS query", "vector", "pi() AS reach"
    )
    matches, n_scratch_rows = collect_with_scratch_row_count(
        spark, lambda: dense._find_nearest_within_radius(queries_df, dense_index)
    )
    assert [row["score"] for row in matches] == pytest.approx([1] * queries_df.count())
    assert n_scratch_rows < len(matches)


def test_region_is_pruned_only_if_no_cell_is_within_search_radius():
    basis_vectors = np.eye(dense.DIMENSIONS, dtype=np.int8)
    cell_centers = pa.table(
        {"vector": dense._matrix_to_list_array(basis_vectors[:2]), "radius": [0.1, 0.5]}
    )
    search_radii = {b"short": 1.0, b"touching": np.pi / 2 - 0.5, b"long": 1.2}
    queries = pa.table(
        {
            "query": list(search_radii),
            "cell": [0] * 3,
            "vector": dense._matrix_to_list_array(basis_vectors[2:5]),
            "reach": list(search_radii.values()),
        }
    )
    assert dense._filter_queries_in_radius(queries, cell_centers)[
        "query"
    ].to_pylist() == [b"touching", b"long"]
    assert (
        dense._filter_queries_in_radius(queries, cell_centers[:0]).num_rows
        == dense._filter_queries_in_radius(queries[:0], cell_centers).num_rows
        == 0
    )


def test_nearest_in_tile_ranks_by_cosine_and_breaks_ties_by_id():
    def make_padded_vectors(*prefixes):
        return dense._matrix_to_list_array(
            np.pad(np.array(prefixes, np.int8), ((0, 0), (0, dense.DIMENSIONS - 2)))
        )

    candidates = pa.table(
        {"id": [9, 4, 7], "vector": make_padded_vectors((127, 0), (5, 0), (100, 100))}
    )
    queries = pa.table(
        {
            "query": [b"tie", b"diagonal", b"zero"],
            "vector": make_padded_vectors((1, 0), (3, 4), (0, 0)),
        }
    )
    matches = index_by_key(
        dense._find_nearest_in_tile(queries, candidates).to_pylist(),
        "query",
        "id",
        "score",
    )
    assert matches == {
        b"tie": (4, 1),
        b"diagonal": (7, pytest.approx(7 / 50**0.5)),
        b"zero": (4, 0),
    }
    assert dense._find_nearest_in_tile(queries, candidates[:0]).num_rows == 0


def test_topic_model_supports_high_cardinality_labels(spark):
    pairs_df = spark.range(1_400).selectExpr(
        "id AS qa_id", "'about word' || id AS question", "'topic' || id AS topic"
    )
    predictions_df = topics.predict_topics(pairs_df, topics.fit_topics(pairs_df))
    assert collect_rows(topics.topic_accuracy(predictions_df)) == [
        {"n_labelled": 1_400, "accuracy": 1.0}
    ]
