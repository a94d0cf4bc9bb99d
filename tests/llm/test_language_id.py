"""Tests for language identification on held-out texts and rejection of unknown languages."""

import random

import pytest
from pyspark.sql.functions import col

from askwave.llm.language_id import Settings, drop_unidentified, identify_languages
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import generate_sentences, table

SCHEMA = "doc_id bigint, text string, lang string"


def labelled(rng: random.Random) -> list[tuple]:
    """Generate training rows. ``two`` spans two scripts, so no single centroid fits it, and has a few wrong labels."""
    script_labels = (
        [("north", "one")] * 100
        + [("south", "two"), ("east", "two")] * 50
        + [("north", "two")] * 3
    )
    return [
        (n, generate_sentences(rng, rng.randint(5, 200), script), lang)
        for n, (script, lang) in enumerate(script_labels, 1_000)
    ]


def test_identifies_held_out_texts_of_any_length(spark):
    rng = random.Random(0)
    lang_by_script = {"north": "one", "south": "two", "east": "two"}
    cases = [
        (script, n_words)
        for script in lang_by_script
        for n_words in (3, 10, 30, 30, 100, 100, 50_000)
    ]
    held_out = [
        (n, generate_sentences(rng, n_words, script), None)
        for n, (script, n_words) in enumerate(cases)
    ]
    edge_cases = [
        None,
        "",
        "12 + 3 = 15!",
        generate_sentences(rng, 50, "unknown"),
        held_out[4][1].upper(),
    ]
    docs = table(
        spark,
        [
            *labelled(rng),
            *held_out,
            *((n, text, None) for n, text in enumerate(edge_cases, 100)),
        ],
        SCHEMA,
    )
    rows_by_id = index_by_key(
        collect_rows(identify_languages(docs, col("lang"), Settings(sample_texts=90))),
        "doc_id",
    )

    predictions = {
        doc_id: (row["lang_pred"], row["rejected"])
        for doc_id, row in rows_by_id.items()
    }
    assert [predictions[n] for n in range(len(cases))] == [
        (lang_by_script[script], False) for script, _ in cases
    ]
    assert all(
        rows_by_id[n]["score"] > 0.9
        for n, (_, n_words) in enumerate(cases)
        if n_words >= 100
    )
    assert [(*predictions[n], rows_by_id[n]["score"]) for n in (100, 101, 102)] == [
        ("und", True, 0)
    ] * 3
    assert rows_by_id[103]["rejected"]
    assert rows_by_id[104]["score"] == rows_by_id[4]["score"]


def test_rejects_only_unlabelled_language_with_shared_script(spark):
    rng = random.Random(2)
    cases = [
        (script, n_words)
        for script in ("north", "south", "east", "northwest")
        for n_words in (60, 100, 400)
    ] * 5
    held_out = [
        (n, generate_sentences(rng, n_words, script), None)
        for n, (script, n_words) in enumerate(cases)
    ]
    actual = collect_rows(
        identify_languages(
            table(spark, [*labelled(rng), *held_out], SCHEMA), col("lang")
        )
    )
    unknown_language_ids = {
        n for n, (script, _) in enumerate(cases) if script == "northwest"
    }
    assert {row["doc_id"] for row in actual if row["rejected"]} == unknown_language_ids


def test_classifies_rows_with_null_or_duplicate_ids_independently(spark):
    rng = random.Random(1)
    known_text = generate_sentences(rng, 60)
    unknown_text = generate_sentences(rng, 60, "unknown")
    edge_cases = [
        (doc_id, text, None)
        for doc_id in (None, 7)
        for text in (known_text, known_text, unknown_text, None)
    ]
    docs = table(spark, [*labelled(rng), *edge_cases], SCHEMA)
    filtered_df = drop_unidentified(docs, col("lang"))
    assert filtered_df.columns == docs.columns
    assert [row["text"] for row in collect_rows(filtered_df) if not row["lang"]] == [
        known_text
    ] * 4
    assert filtered_df.count() == 203 + 4


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "some words", None), (2, "123", "one")]],
    ids=["empty", "no usable label"],
)
def test_without_labels_predicts_und_and_rejects_only_texts_without_letters(
    spark, rows
):
    actual = collect_rows(identify_languages(table(spark, rows, SCHEMA), col("lang")))
    assert index_by_key(actual, "doc_id", "lang_pred", "rejected") == {
        n: ("und", text == "123") for n, text, _ in rows
    }
