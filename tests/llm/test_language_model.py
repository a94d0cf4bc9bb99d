"""Tests that the HMM recursions match sums over all state paths and the trained model is a valid distribution."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from askwave.llm import hidden_markov
from askwave.llm.language_model import TrainingSettings, score_documents
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import generate_sentences, table


@pytest.mark.parametrize("group_symbols", [4, 1_000])
def test_likelihoods_and_expected_counts_match_brute_force(monkeypatch, group_symbols):
    monkeypatch.setattr(hidden_markov, "GROUP_SYMBOLS", group_symbols)
    rng = np.random.default_rng(0)
    model = hidden_markov.HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [rng.integers(4, size=length) for length in (3, 1, 6, 3, 2)]

    expected = hidden_markov.HiddenMarkovModel(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.moves[transition] for transition in pairwise(path))
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            expected.start[path[0]] += prob / likelihoods[-1]
            np.add.at(expected.emissions, (symbols, path), prob / likelihoods[-1])
            for transition in pairwise(path):
                expected.moves[transition] += prob / likelihoods[-1]

    packed = np.concatenate(sequences), np.array(
        [len(symbols) for symbols in sequences]
    )
    np.testing.assert_allclose(
        hidden_markov.log10_likelihoods(model, *packed), np.log10(likelihoods)
    )
    np.testing.assert_allclose(
        np.vstack(hidden_markov.expected_counts(model, *packed)), np.vstack(expected)
    )


def test_scores_coherent_text_above_shuffled_text_and_handles_edge_cases(spark):
    rng = random.Random(0)
    training_rows = [
        (n, generate_sentences(rng, 80, ("north", "south")[n % 2]))
        for n in range(1, 200)
    ]
    words = f"{generate_sentences(rng, 40, 'north')} {generate_sentences(rng, 40, 'south')}".split()
    shuffled_text = " ".join(rng.sample(words, len(words)))
    held_out = dict(
        enumerate(
            [
                " ".join(words),
                shuffled_text,
                None,
                " ",
                "never-seen",
                generate_sentences(rng, 60_000),
            ],
            -6,
        )
    )
    edge_cases = [(None, "ja ja"), (0, "ja"), (0, "ja")]
    rows = collect_rows(
        score_documents(
            table(spark, [*training_rows, *held_out.items(), *edge_cases]),
            col("doc_id") < 0,
        )
    )

    assert len(rows) == 208
    assert {row["train_tokens"] for row in rows} == {199 * 81 + 7}
    assert all(-math.inf < row["score"] < 0 for row in rows)
    scored = index_by_key([row for row in rows if row["held_out"]], "doc_id")
    assert scored[-6]["base_score"] == pytest.approx(scored[-5]["base_score"])
    assert scored[-6]["score"] > scored[-6]["base_score"] > scored[-5]["score"]
    counts = [
        (scored[doc_id]["n_tokens"], scored[doc_id]["n_known"])
        for doc_id in (-4, -3, -2)
    ]
    assert counts == [(1, 1), (1, 1), (2, 1)]
    assert scored[-1]["n_tokens"] == 60_001


def test_single_state_with_full_backoff_matches_smoothed_unigram_model(spark):
    rows = [(1, "a a a b"), (2, "a ab cab"), (3, "b cab dab")]
    settings = TrainingSettings(n_states=1, iterations=1, min_count=2, backoff=1.0)
    scores = index_by_key(
        collect_rows(score_documents(table(spark, rows), col("doc_id") == 3, settings)),
        "doc_id",
        "score",
    )
    # Nine tokens, five distinct tokens, and one pseudocount for the unseen words of each class.
    smoothed_total = 9 + 5 + 256
    assert scores[1] == pytest.approx(math.log10(5 * 5 * 5 * 2 * 3 / smoothed_total**5))
    assert scores[3] == pytest.approx(math.log10(2 * 2 * 1 * 3 / smoothed_total**4))


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b")]], ids=["empty table", "nothing to learn from"]
)
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scored = collect_rows(
        score_documents(table(spark, rows), lit(True), TrainingSettings(iterations=1))
    )
    assert [(row["n_tokens"], row["n_known"], row["base_score"]) for row in scored] == [
        (3, 0, 0.0)
    ] * len(rows)
