"""Tests that the pruned search returns the same results as brute-force scoring."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from askwave.functions import sparse
from askwave.operators import matching, search
from askwave.operators.index import IndexSettings, build_index, fit_index
from askwave.queries.common_sql import TYPED_MATCHES
from askwave.session import clone_session
from askwave.sources.index_store import load_index, save_index
from askwave.sources.tables import QA_PAIRS, TYPED_QUESTIONS
from tests.compare import assert_matches_sql, index_by_key, collect_rows
from tests.scratch import collect_with_scratch_row_count

N_TERMS = 60


def vectors(
    seed: int, n_vectors: int, key_col: str, labels: tuple = (None,), corpus_id: int = 0
) -> pa.Table:
    """Generate unit vectors with skewed term frequencies, duplicates and some long term lists, rarest term first."""
    rng, rows = random.Random(seed), []
    for vector_id in rng.sample(range(10 * n_vectors), n_vectors):
        n_tokens = rng.choice([1, 1, 2, 3, 5, 8, 200])
        counts = Counter(
            rng.choices(
                range(N_TERMS), [1 / (1 + term) for term in range(N_TERMS)], k=n_tokens
            )
        )
        terms = sorted(counts, reverse=True)
        weights = np.array([counts[term] * np.log(3 + term) for term in terms])
        term_names = [f"w{corpus_id}t{term}" for term in terms]
        rows.append(
            (
                10_000 * corpus_id + vector_id,
                term_names,
                weights / np.linalg.norm(weights),
                rng.choice(labels),
            )
        )
    schema = pa.schema(
        {
            key_col: pa.int64(),
            "terms": pa.list_(pa.string()),
            "weights": pa.list_(pa.float64()),
            "label": pa.string(),
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def score_all_pairs(queries: pa.Table, candidates: pa.Table) -> dict:
    scores = {}
    candidate_rows = candidates.to_pylist()
    for query in queries.to_pylist():
        weights = dict(zip(query["terms"], query["weights"]))
        for row in candidate_rows:
            score = sum(
                weights.get(term, 0) * weight
                for term, weight in zip(row["terms"], row["weights"])
            )
            if score and (query["label"] is None or query["label"] != row["label"]):
                scores[query["query"], row["id"]] = score
    return scores


def best(scores: dict, k: int | None = None, floor: float = 0.0) -> dict:
    rank_by_query, top_scores = Counter(), {}
    for query_id, candidate_id in sorted(
        scores, key=lambda pair: (-round(scores[pair], 9), pair[1])
    ):
        rank_by_query[query_id] += 1
        if round(scores[query_id, candidate_id], 9) >= floor and (
            k is None or rank_by_query[query_id] <= k
        ):
            top_scores[query_id, candidate_id] = scores[query_id, candidate_id]
    return top_scores


@pytest.fixture(scope="module")
def worlds(spark):
    """Combine random corpora with disjoint vocabularies and return queries, search tables and brute-force scores."""
    rng, queries, candidates, exact_scores = random.Random(0), [], [], {}
    for corpus_id in range(60):
        labels = rng.choice([(None,), ("a",), ("a", "a", "b", None)])
        queries.append(vectors(2 * corpus_id, 25, "query", labels, corpus_id))
        candidates.append(
            vectors(
                2 * corpus_id + 1,
                rng.choice([0, 1, 5, 40, 150, 400]),
                "id",
                labels,
                corpus_id,
            )
        )
        exact_scores |= score_all_pairs(queries[-1], candidates[-1])
    queries, candidates = (
        spark.createDataFrame(pa.concat_tables(tables).combine_chunks())
        for tables in (queries, candidates)
    )
    return queries, search.build_tables(candidates, slice_postings=10), exact_scores


@pytest.mark.parametrize(
    ("k", "floor"), [(1, 0.0), (3, 0.0), (10, 0.0), (20, 0.3), (1, 0.6), (3, 1.0)]
)
def test_nearest_matches_brute_force(worlds, k, floor):
    queries_df, search_tables, exact_scores = worlds
    actual = index_by_key(
        collect_rows(search.nearest(queries_df, search_tables, k, floor)),
        "query id",
        "score",
    )
    assert actual == pytest.approx(best(exact_scores, k, floor))


@pytest.mark.parametrize("floor", [0.0, 0.3, 0.6, 1.0])
def test_cosine_join_returns_all_pairs_at_or_above_threshold(worlds, floor):
    queries_df, search_tables, exact_scores = worlds
    actual = index_by_key(
        collect_rows(search.cosine_join(queries_df, search_tables, floor)),
        "query id",
        "score",
    )
    assert actual == pytest.approx(best(exact_scores, floor=floor))


def test_index_with_sliced_posting_lists_is_exact_after_save_and_load(
    spark, data_dir, tmp_path
):
    save_index(
        build_index(QA_PAIRS.load(spark, data_dir), IndexSettings(slice_postings=3)),
        str(tmp_path),
    )
    index = load_index(spark, str(tmp_path))
    assert index.questions.long_lists.filter("n_slices > 5").count() > 0
    matches_df = matching.find_top_matches(
        TYPED_QUESTIONS.load(spark, data_dir), index, 3
    )
    reference_sql = f"WITH {TYPED_MATCHES} FROM scores WHERE position <= 3"
    assert_matches_sql(
        matches_df.select("query_id", "qa_id", "score", "position"),
        reference_sql,
        data_dir,
    )


def test_search_does_not_materialize_candidate_pairs(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    queries = vectors(1, 200, "query")
    candidates = vectors(2, 1_000, "id")
    search_tables = search.build_tables(session.createDataFrame(candidates))
    matches, n_scratch_rows = collect_with_scratch_row_count(
        session,
        lambda: search.nearest(session.createDataFrame(queries), search_tables, 1),
    )
    assert index_by_key(matches, "query id", "score") == pytest.approx(
        best(score_all_pairs(queries, candidates), 1)
    )
    assert 0 < n_scratch_rows <= 2 * queries.num_rows


def test_each_query_block_is_joined_to_each_slice_once(worlds, monkeypatch):
    queries_df, search_tables, exact_scores = worlds
    monkeypatch.setattr(search, "MOST_TERMS_PER_TASK", 2_000)
    matches = collect_rows(search.cosine_join(queries_df, search_tables, 0.6))
    assert len(matches) == len(best(exact_scores, floor=0.6))
    assert index_by_key(matches, "query id", "score") == pytest.approx(
        best(exact_scores, floor=0.6)
    )


@pytest.mark.parametrize("piece", [1, 700, 1 << 17])
def test_scores_are_independent_of_chunk_size(piece, monkeypatch):
    monkeypatch.setattr(sparse, "PIECE", piece)
    queries = vectors(3, 60, "query")
    candidates = vectors(4, 90, "id")
    actual = {}
    for query_indices, candidate_indices, scores in search._score_candidates(
        queries.append_column("floor", [[0.3] * 60]), candidates
    ):
        actual |= zip(
            zip(
                queries["query"].take(query_indices).to_pylist(),
                candidates["id"].take(candidate_indices).to_pylist(),
            ),
            scores,
        )
    assert actual == pytest.approx(
        best(score_all_pairs(queries, candidates), floor=0.3)
    )


def test_matches_are_independent_of_vector_magnitude(spark):
    queries = vectors(5, 40, "query")
    candidates = vectors(6, 200, "id")
    scaled_queries_df, scaled_candidates_df = (
        spark.createDataFrame(table).selectExpr(
            key_col,
            "terms",
            f"transform(weights, w -> w * (2 + {key_col} % 7)) AS weights",
        )
        for table, key_col in ((queries, "query"), (candidates, "id"))
    )
    actual = index_by_key(
        collect_rows(
            search.nearest(
                scaled_queries_df, search.build_tables(scaled_candidates_df), 2
            )
        ),
        "query id",
        "score",
    )
    assert actual == pytest.approx(best(score_all_pairs(queries, candidates), 2))


def test_index_slices_use_under_five_bytes_per_posting(spark):
    rng = random.Random(0)
    n_questions = 3_000
    n_terms = 12
    questions = [
        " ".join(f"word{term}" for term in rng.sample(range(500), n_terms))
        for _ in range(n_questions)
    ]
    pairs_df = spark.createDataFrame(
        pa.table({"qa_id": range(n_questions), "question": questions})
    )
    slices_df = fit_index(
        pairs_df.selectExpr("*", "'' AS answer", "'' AS link")
    ).questions.slices
    assert (
        0
        < slices_df.selectExpr("sum(length(block))").first()[0]
        < 5 * n_questions * n_terms
    )


def test_search_retains_only_matches_in_scratch_storage(spark, worlds):
    queries_df, search_tables, exact_scores = worlds
    matches, n_scratch_rows = collect_with_scratch_row_count(
        spark, lambda: search.nearest(queries_df, search_tables, 1)
    )
    assert n_scratch_rows == len(matches) == len(best(exact_scores, 1))
