"""Tests for benchmark n-gram detection, checked against a brute-force scan, and contamination removal."""

import random
import re
from itertools import groupby

import pytest

from askwave.llm.decontamination import (
    ContaminationRule,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import make_unique_words, table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def compute_expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(broadcast_bytes=2_000)],
    ids=["one part", "several parts"],
)
def test_contamination_matches_brute_force_scan(spark, rule):
    rng = random.Random(0)
    items = [
        (1, make_unique_words(0, 30, "q")),
        (2, make_unique_words(10, 40, "q")),
        (10, "Éa, b-c"),
        (3, "solo"),
        (3, "solo"),
    ]
    items += [(4, None), (5, "?!"), (None, "nameless item")]
    fragments = [
        make_unique_words(5, 25, "Q"),
        make_unique_words(0, 12, "q"),
        make_unique_words(27, 40, "q"),
        "Éa b_C",
        "éa b c",
        "SOLO",
        "solos",
    ]
    texts = [
        "; ".join(
            rng.choices(
                [*fragments, "nameless item", make_unique_words(0, 150)], k=n % 7
            )
        )
        for n in range(60)
    ]
    texts += [
        f"{make_unique_words(0, n)} {make_unique_words(0, 13, 'q')}"
        for n in (247, 248, 499, 500, 511, 512, 100_000)
    ]
    docs = dict(enumerate([*texts, None, "..."]))
    actual = collect_rows(
        find_contamination(
            table(spark, list(docs.items())),
            table(spark, items, BENCHMARK_SCHEMA),
            rule,
        )
    )
    expected = {
        doc_id: compute_expected_contamination(text, items)
        for doc_id, text in docs.items()
    }
    assert (
        index_by_key(
            actual, "doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
        )
        == expected
    )


def test_removes_documents_or_spans_with_null_or_duplicate_ids(spark):
    contaminated_text = "(Say: What is TWO plus two? Fine. what is two plus two"
    trimmed_text = "(Say: Fine. "
    docs = table(
        spark,
        [
            (doc_id, text)
            for doc_id in (None, 1)
            for text in (contaminated_text, contaminated_text, " Clean text! ", None)
        ],
    )
    benchmark = table(spark, [(1, "what is two plus two")], BENCHMARK_SCHEMA)
    filtered = drop_contaminated(docs, benchmark)
    trimmed = remove_contaminated_spans(docs, benchmark)
    assert filtered.columns == trimmed.columns == docs.columns
    assert (
        sorted(str(row["text"]) for row in collect_rows(filtered))
        == [" Clean text! "] * 2 + ["None"] * 2
    )
    assert (
        sorted(str(row["text"]) for row in collect_rows(trimmed))
        == [" Clean text! "] * 2 + [trimmed_text] * 4 + ["None"] * 2
    )


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_finds_no_contamination_when_either_table_is_empty(spark, docs, items):
    actual = collect_rows(
        find_contamination(table(spark, docs), table(spark, items, BENCHMARK_SCHEMA))
    )
    assert [(row["n_words"], row["n_hit"], row["contaminated"]) for row in actual] == [
        (2, 0, False)
    ] * len(docs)
