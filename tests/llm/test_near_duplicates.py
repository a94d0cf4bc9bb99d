"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from askwave.llm import near_duplicates, sketches
from askwave.llm.components import connected_components
from askwave.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    join_texts_with_salting,
)
from askwave.session import clone_session
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import make_unique_words, table


def cluster_by_brute_force(texts: dict) -> dict:
    words = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        key: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for key, w in words.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts}


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketch_fills_all_bins_and_estimates_jaccard_similarity(size):
    texts = [
        make_unique_words(0, n, f"t{trial}x")
        for trial in range(100)
        for n in (size, size * 3 // 4)
    ]
    bins = sketches.sketch(*sketches.hash_shingles(pa.array(texts), 1), 128)
    assert (bins != sketches.EMPTY_BIN).all()
    estimated_similarity = (bins[::2] == bins[1::2]).mean(axis=1)
    assert estimated_similarity.mean() == pytest.approx(0.75, abs=0.015)
    assert estimated_similarity.std() <= 1.15 * np.sqrt(0.75 * 0.25 / 128)
    band_keys = sketches.compute_band_keys(bins, 32)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()


@pytest.mark.parametrize(
    "first_probes",
    [1, near_duplicates.FIRST_PROBES],
    ids=["several passes", "one pass"],
)
def test_groups_match_brute_force(spark, monkeypatch, first_probes):
    monkeypatch.setattr(near_duplicates, "FIRST_PROBES", first_probes)
    rng = random.Random(1)

    def make_edited_text(n_edits: int) -> str:
        words = make_unique_words(0, 120, "base").split()
        for position in rng.sample(range(0, 120, 10), n_edits):
            words[position] = f"edit{position}"
        return " ".join(words)

    texts = [
        *(make_edited_text(rng.randint(0, 9)) for _ in range(90)),
        *(make_unique_words(10 * step, 10 * step + 100, "chain") for step in range(25)),
        *(
            f"{make_unique_words(0, 60, 'boilerplate')} {make_unique_words(0, 25, f'own{n}x')}"
            for n in range(60)
        ),
        *[
            "Many copies of ONE text, all of them alike",
            "many\tcopies of one text,  all of them alike\n",
        ]
        * 40,
        *(make_unique_words(0, n, "exactly") for n in (79, 104)),
        *(make_unique_words(0, n, "just_below") for n in (78, 104)),
        *(make_unique_words(0, n, "long") for n in (150_000, 150_100)),
        *(None, None, "", " \n", "two words", "Two WORDS", "two words more", "É", "é"),
    ]
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows = collect_rows(find_near_duplicate_groups(table(spark, list(docs.items()))))
    assert index_by_key(
        rows, "doc_id", "n_shingles", "component_id"
    ) == cluster_by_brute_force(docs)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c d"),
        (3, "c d"),
        (4, None),
        (4, None),
        (5, ""),
        (None, "a b"),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert index_by_key(collect_rows(deduplicated_df), "doc_id", "text") == {
        1: "a b",
        4: None,
        5: "",
        None: "a b",
    }


def test_salted_join_spreads_hot_key_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    shuffle_join_session = clone_session(spark, settings)
    join_key_by_id = dict.fromkeys(range(10, 1_010), 1) | {3: 2}
    pairs = table(
        shuffle_join_session, list(join_key_by_id.items()), "a bigint, b bigint"
    ).select("a", "b")
    texts = table(
        shuffle_join_session, [(1, "text 1"), (2, "text 2"), (4, "unused")]
    ).select("doc_id", "text")
    rows = collect_rows(
        join_texts_with_salting(pairs, texts, slice_pairs=20).withColumn(
            "task", spark_partition_id()
        )
    )
    assert sorted((row["a"], row["text_b"]) for row in rows) == sorted(
        (a, f"text {b}") for a, b in join_key_by_id.items()
    )
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 3


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_near_duplicate_groups(table(spark, []))) == []


def test_long_chain_and_star_graph_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1_000, n) for n in range(300, 400)]
        + [(7_000, 7_000)]
    )
    actual = index_by_key(
        collect_rows(connected_components(table(spark, edges, "a bigint, b bigint"))),
        "node",
        "component",
    )
    assert actual == dict.fromkeys(range(1, 201), 0) | dict.fromkeys(
        [1_000, *range(301, 400)], 300
    )
