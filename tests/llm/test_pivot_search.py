"""Tests that pivot-based pruning skips candidates without losing any top-k result."""

import math

import numpy as np
import pytest

from askwave.llm.pivot_search import (
    VectorBlock,
    PivotSettings,
    scan_in_bound_order,
    top_inner_products,
)
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import table

SCHEMA = "vec_id bigint, embedding array<double>"


def test_prunes_most_candidates_when_intrinsic_dimension_is_low():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5_000, 3)) @ rng.normal(size=(3, 32))
    candidates = VectorBlock(
        vectors, np.linalg.norm(vectors[:, None] - vectors[-24:], axis=2)
    )
    tiles = scan_in_bound_order(
        VectorBlock(*(column[:50] for column in candidates)), candidates, 10
    )
    scores = np.vstack([scores for _, scores in tiles])
    np.testing.assert_allclose(
        np.sort(scores)[:, -10:], np.sort(vectors[:50] @ vectors.T)[:, -10:]
    )
    assert np.isfinite(scores).mean() < 0.1


@pytest.mark.parametrize(
    ("width", "spread"),
    [(2, 4), (20, 50_000)],
    ids=["many ties", "beyond single precision"],
)
def test_multi_block_results_match_brute_force(spark, width, spread):
    vectors = np.random.default_rng(1).integers(-spread, spread, size=(600, width))
    vectors[::3] = vectors[0]
    docs = table(spark, list(enumerate(vectors.astype(float).tolist())), SCHEMA)
    settings = PivotSettings(
        n_pivots=6, pivot_sample=50, block_candidates=250, block_queries=40
    )
    actual = collect_rows(
        top_inner_products(docs.filter("vec_id % 7 = 0"), docs, 5, settings)
    )

    scores = (vectors @ vectors.T).tolist()
    expected = {
        (query_id, rank): (vec_id, scores[query_id][vec_id])
        for query_id in range(0, 600, 7)
        for rank, vec_id in enumerate(
            sorted(
                set(range(600)) - {query_id}, key=lambda n: (-scores[query_id][n], n)
            )[:5],
            1,
        )
    }
    assert index_by_key(actual, "query_id rank", "vec_id", "score") == expected


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    docs = table(
        spark,
        [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, []), *invalid_rows],
        SCHEMA,
    )
    actual = index_by_key(
        collect_rows(top_inner_products(docs, docs, 20)),
        "query_id rank",
        "vec_id",
        "score",
    )
    assert actual == {
        (1, 1): (3, 0),
        (1, 2): (2, -3),
        (2, 1): (3, 0),
        (2, 2): (1, -3),
        (3, 1): (1, 0),
        (3, 2): (2, 0),
    }


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = table(spark, [(1, [1.0])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert (
        collect_rows(top_inner_products(non_empty_df, empty_df, 3))
        == collect_rows(top_inner_products(empty_df, non_empty_df, 3))
        == []
    )
