"""Tests that a vocabulary too large to broadcast gives the same results without shuffling every token."""

import random

import pyarrow as pa
import pytest

from askwave.functions.text import tokenize
from askwave.operators import tfidf
from askwave.plans import skew
from askwave.plans.scratch import materialize
from askwave.session import clone_session
from tests.compare import index_by_key, collect_rows
from tests.scratch import (
    get_shuffle_file_sizes,
    measure_shuffle_bytes,
    get_new_shuffle_bytes,
)

N_PAIRS, N_WORDS, N_COMMON = 1_000, 60, 200


@pytest.fixture
def small_and_large(spark, monkeypatch):
    """Return text pairs and their vocabulary in two sessions: one with auto-broadcast joins and one without."""
    monkeypatch.setattr(skew, "COMMON_KEYS", N_COMMON)
    rng = random.Random(0)
    common_terms = [f"word{i}" for i in range(N_COMMON)]
    texts = {
        column: [
            " ".join([*rng.choices(common_terms, k=N_WORDS), f"rare{step * i}"])
            for i in range(N_PAIRS)
        ]
        for column, step in (("asked", 1), ("matched", 2))
    }
    pairs_df = spark.createDataFrame(
        pa.table({"id": range(N_PAIRS), **texts})
    ).coalesce(1)
    tables = pairs_df, tfidf.fit_vocabulary(pairs_df, "asked", N_PAIRS)
    sessions = spark, clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    return [
        [materialize(table, "given", session) for table in tables]
        for session in sessions
    ]


def test_similarity_shuffles_only_rare_terms_for_vocabulary_join(
    spark, small_and_large
):
    broadcast_df, non_broadcast_df = (
        tfidf.compute_paired_similarity(
            pairs_df, ["id"], tokenize("asked"), tokenize("matched"), vocabulary_df
        )
        for pairs_df, vocabulary_df in small_and_large
    )
    similarities, shuffle_bytes = [], []
    for similarity_df in (broadcast_df, non_broadcast_df):
        sizes_before = get_shuffle_file_sizes(spark)
        similarities.append(
            index_by_key(collect_rows(similarity_df), "id", "similarity")
        )
        shuffle_bytes.append(get_new_shuffle_bytes(spark, sizes_before))
    assert similarities[1] == pytest.approx(similarities[0])
    assert shuffle_bytes[1] <= 1.4 * shuffle_bytes[0]


def test_vectors_include_common_and_rare_terms(small_and_large):
    broadcast_vectors, non_broadcast_vectors = (
        index_by_key(
            collect_rows(
                tfidf.build_term_vectors(
                    pairs_df, ["id"], tokenize("matched"), vocabulary_df
                )
            ),
            "id",
        )
        for pairs_df, vocabulary_df in small_and_large
    )
    assert len(non_broadcast_vectors) == N_PAIRS
    assert non_broadcast_vectors == broadcast_vectors


def test_similarity_shuffle_size_stays_close_to_input_size(spark, small_and_large):
    pairs_df, vocabulary_df = small_and_large[0]
    similarity_df = tfidf.compute_paired_similarity(
        pairs_df, ["id"], tokenize("asked"), tokenize("matched"), vocabulary_df
    )
    assert measure_shuffle_bytes(spark, similarity_df) < 1.2 * measure_shuffle_bytes(
        spark, pairs_df.repartition("id")
    )


def test_vectors_are_built_without_shuffling_a_row_per_token(spark, small_and_large):
    pairs_df, vocabulary_df = small_and_large[1]
    vectors_df = tfidf.build_term_vectors(
        pairs_df, ["id"], tokenize("matched"), vocabulary_df
    )
    assert measure_shuffle_bytes(spark, vectors_df) < 1.5 * measure_shuffle_bytes(
        spark, pairs_df.select("id", "matched").repartition("id")
    )
