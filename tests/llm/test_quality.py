"""Tests that the label model recovers labeller accuracies and the scorer separates clean from corrupted text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from askwave.llm import quality, text_signals
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import generate_sentences, table

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(f"{word}#@%" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(words[:2] * 40),
    lambda words: " ".join(words[:1] * 80),
)


def test_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.6)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    np.testing.assert_allclose(
        quality.estimate_accuracies(patterns, counts, 0.7), accuracies, atol=0.015
    )


def test_computes_word_level_signals_per_text():
    signals = text_signals.measure(
        pa.array(["no", None, "no no no no Stop. LOUD $5 42"])
    )
    assert [column[1] for column in signals] == [0] * len(signals)
    assert dict(zip(text_signals.SIGNALS, (column[2] for column in signals))) == {
        "n_words": 8,
        "mean_length": 21 / 8,
        "plain_share": 5 / 8,
        "shouted_share": 1 / 8,
        "symbol_share": 1 / 8,
        "letterless_share": 2 / 8,
        "stop_share": 1 / 8,
        "stutter_share": 3 / 8,
        "distinct_share": 5 / 8,
        "fresh_phrase_share": 5 / 6,
    }


def test_classifies_out_of_sample_documents_correctly(spark):
    rng = random.Random(0)
    clean = [(n, generate_sentences(rng, rng.randint(30, 150))) for n in range(1, 500)]
    corrupted = [
        (
            -n,
            TEXT_CORRUPTIONS[n % len(TEXT_CORRUPTIONS)](
                generate_sentences(rng, 60).split()
            ),
        )
        for n in range(1, 300)
    ]
    long_text = " ".join(text for _, text in clean * 3)
    edge_cases = [
        (None, clean[0][1]),
        clean[1],
        clean[1],
        (900, long_text),
        (-900, None),
        (-901, ""),
        (-902, " \n"),
    ]
    rows = collect_rows(
        quality.classify_quality(
            table(spark, clean + corrupted + edge_cases),
            quality.Settings(sample_rows=400),
        )
    )
    assert len(rows) == len(clean + corrupted + edge_cases)
    assert np.mean([row["keep"] == ((row["doc_id"] or 1) > 0) for row in rows]) >= 0.98
    assert {
        (row["n_votes"], row["score"]) for row in rows if (row["doc_id"] or 1) <= -900
    } == {(0, 0)}
    assert len({row["score"] for row in rows if row["doc_id"] == 2}) == 1
    assert all(row["keep"] for row in rows if row["doc_id"] in (None, 900))


def test_filters_rows_with_duplicate_ids_independently_and_preserves_values(spark):
    rng = random.Random(1)
    clean = [(n, generate_sentences(rng, 80)) for n in [None, *range(60)]]
    corrupted = [
        (n, TEXT_CORRUPTIONS[0](generate_sentences(rng, 60).split()))
        for n in [None, *range(30)]
    ]
    docs = table(spark, [*clean, *corrupted, (70, None), (71, "")])
    filtered_df = quality.drop_low_quality(docs, quality.Settings(sample_rows=400))
    assert filtered_df.columns == docs.columns
    assert index_by_key(collect_rows(filtered_df), "doc_id", "text") == dict(clean)


@pytest.mark.parametrize("rows", [[], [(1, "a b c")]], ids=["empty table", "no votes"])
def test_score_defaults_to_prior_without_votes(spark, rows):
    actual = quality.classify_quality(
        table(spark, rows), quality.Settings(labellers={"silent": ("false", "false")})
    )
    assert index_by_key(collect_rows(actual), "doc_id", "score") == pytest.approx(
        {doc_id: 0.7 for doc_id, _ in rows}
    )
