"""Tests for source targets, guaranteed copies and Pareto sampling against hand-computed values."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from askwave.llm.columns import word_count
from askwave.llm.mixing import (
    MixSettings,
    allocate_copies,
    assign_cyclic_weights,
    mix_sources,
)
from askwave.session import clone_session
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import make_unique_words, table

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, n bigint, worth double"
TEXT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, [(source,) for source in ("b", None, "é", "B", "", "b")], "source string"
    )
    weights = index_by_key(
        collect_rows(assign_cyclic_weights(docs, (3, 1, 2))), "source", "weight"
    )
    assert weights == {"": 3, "B": 1, "b": 2, "é": 3, None: 1}


def test_redistributes_all_excess_from_capped_sources(spark):
    counts = {"tiny": 10, "small": 30, "hot": 100, None: 50, "unlisted": 10}
    rows = [
        (n, source, 10, None) for n, source in enumerate(Counter(counts).elements())
    ]
    weights = table(
        spark,
        [("tiny", 6), ("small", 2), ("hot", 1), ("hot", 3), (None, 1), ("absent", 9)],
        WEIGHT_SCHEMA,
    )
    docs = table(
        spark,
        [*rows, (900, "hot", None, None), (901, "hot", -5, None)],
        SIZED_DOCUMENT_SCHEMA,
    )
    actual = collect_rows(
        allocate_copies(docs, weights, col("n"), MixSettings(scale=1.5, max_copies=2))
    )

    targets = {"tiny": 200, "small": 600, "hot": 1_650, None: 550, "unlisted": 0}
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert {
        source: sum(row["taken"] for row in actual if row["source"] == source)
        for source in counts
    } == targets
    copies = {
        source: {
            row["copies"] for row in actual if row["source"] == source and row["size"]
        }
        for source in counts
    }
    assert copies == {
        "tiny": {2},
        "small": {2},
        "hot": {1, 2},
        None: {1, 2},
        "unlisted": {0},
    }


def test_fixed_size_sample_matches_inclusion_probabilities_regardless_of_partitioning(
    spark,
):
    doc_weights = (
        [1.0] * 2_000
        + [3.0] * 2_000
        + [500.0] * 100
        + [0.0, None, float("nan"), -1.0] * 25
    )
    settings = MixSettings(scale=1_700 / 4_200, fixed_count=True)
    samples = []
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    for session in (spark, no_coalesce_session):
        docs = table(
            session,
            [(n, "web", 1, weight) for n, weight in enumerate(doc_weights)],
            SIZED_DOCUMENT_SCHEMA,
        )
        actual = collect_rows(
            allocate_copies(
                docs,
                table(session, [("web", 1)], WEIGHT_SCHEMA),
                col("n"),
                settings,
                col("worth"),
            )
        )
        samples.append({row["doc_id"] for row in actual if row["copies"]})

    assert samples[0] == samples[1]
    assert len(samples[0]) == 1_700
    inclusion_probs = {1.0: 0.2, 3.0: 0.6, 500.0: 1.0}
    assert {
        row["worth"]: row["inclusion"] for row in actual if row["inclusion"]
    } == pytest.approx(inclusion_probs)
    sampled_counts = Counter(doc_weights[doc_id] for doc_id in samples[0])
    assert {
        weight: n / doc_weights.count(weight) for weight, n in sampled_counts.items()
    } == pytest.approx(inclusion_probs, abs=0.025)


@pytest.mark.parametrize("is_empty", [False, True])
def test_mix_sources_replicates_whole_rows(spark, is_empty):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, make_unique_words(0, 100_000), "y"),
    ]
    docs = table(
        spark,
        [] if is_empty else [*rows, (3, None, "x"), (4, " ", "blank")],
        TEXT_SCHEMA,
    )
    mixed_df = mix_sources(
        docs,
        assign_cyclic_weights(docs, (1,)),
        word_count(col("text")),
        MixSettings(scale=5, max_copies=3),
    )
    assert mixed_df.columns == docs.columns
    actual = Counter(
        (row["doc_id"], row["text"], row["source"]) for row in collect_rows(mixed_df)
    )
    assert actual == Counter([] if is_empty else rows * 3)
