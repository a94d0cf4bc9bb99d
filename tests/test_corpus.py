"""Tests for cleaning, splitting, exporting and editing the Q&A corpus."""

from collections import Counter

import pytest

from askwave.queries import corpus
from tests.compare import index_by_key
from tests.tables import CORPUS, HELD_OUT, make_timestamp

# Synthetic malformed texts mapped to their expected cleaned output.
CLEANING_CASES = {
    "<b>Đau ĐẦU</b> là gì?": "đau đầu là gì?",
    "Tôi bị ho. Uống thuốc gì?": "tôi bị ho.",
    "Sốt? Ho? Đau? Hết.": "sốt? hết.",
    "Đau quá! Làm sao?": "đau quá làm sao?",
    "Sốt 38.5 độ có sao?": "sốt 38.",
    "https://a.example/x xem\nsốt cao": "sốt cao",
    "xem https://a.example/x": "xem https: a.example x",
    "a\rhttp://b.example": "a http: b.example",
    "ho... sốt....": "ho. sốt..",
    "a<br>b": "ab",
    "x < 5 và y > 3": "x 3",
    "be\N{COMBINING DOT BELOW}\N{COMBINING CIRCUMFLEX ACCENT}nh": "be nh",
    "a\N{NO-BREAK SPACE}\tb_c": "a b_c",
    "@#$": "",
    None: None,
}


def make_qa_pairs(*questions):
    return [
        (qa_id, question, "answer", "link", None)
        for qa_id, question in enumerate(questions)
    ]


def test_cleaning_applies_every_rule_once_and_in_order(run):
    rows = run(corpus.clean_text, qa_pairs=make_qa_pairs(*CLEANING_CASES))
    assert index_by_key(rows, "qa_id", "question_processed") == dict(
        enumerate(CLEANING_CASES.values())
    )


def test_light_cleaning_preserves_content(run):
    rows = run(
        corpus.clean_text_light, qa_pairs=make_qa_pairs(" <B>Sốt 38.5.", "", None)
    )
    assert index_by_key(rows, "qa_id", "question_light") == {
        0: " <b>sốt 38,5,",
        1: "",
        2: None,
    }


def test_terms_have_at_least_two_characters(run):
    rows = run(corpus.tokenize, qa_pairs=make_qa_pairs("Vitamin C và B12", "x", None))
    assert index_by_key(rows, "position", "term") == {1: "vitamin", 2: "và", 3: "b12"}


def test_cleaning_losses_does_not_truncate_long_text(run):
    rows = run(
        corpus.cleaning_losses,
        qa_pairs=make_qa_pairs("ho " * 20_000 + ". sốt ho?", "sốt ho?"),
    )
    assert rows == [
        {"qa_id": 0, "n_before": 20_002, "n_after": 20_000, "lost_terms": ["sốt"]}
    ]


def test_split_drops_only_pairs_with_null_required_fields(run):
    pairs = [
        (1, "", "NA", " ", None),
        (2, None, "a", "l", "t"),
        (3, "q", "a", None, "t"),
        (8, "q", "a", "l", "t"),
    ]
    rows = run(corpus.split_train_test, qa_pairs=pairs)
    assert index_by_key(rows, "qa_id", "split") == {
        1: "train",
        2: "dropped",
        3: "dropped",
        8: "test",
    }


@pytest.mark.parametrize(("n", "n_test"), [(1, 1), (15, 3), (16, 4)])
def test_exact_split_rounds_test_size_up(run, n, n_test):
    rows = run(corpus.split_exact_size, qa_pairs=make_qa_pairs(*["same"] * n, None))
    assert Counter(row["split"] for row in rows) == Counter(
        test=n_test, train=n - n_test
    )


def test_idf_is_smoothed_and_ignores_held_out_rows(run):
    rows = run(corpus.fit_vocabularies, qa_pairs=CORPUS + HELD_OUT)
    idf = index_by_key(
        [row for row in rows if row["field"] == "question"], "term", "idf"
    )
    assert len(idf) == 12
    assert [idf["sốt"], idf["đầu"], idf["đau"], idf["gì"]] == pytest.approx(
        [2.098612, 1.693147, 1.405465, 1], abs=1e-6
    )


def test_csv_export_preserves_special_characters(run):
    edge_cases = [' say "hi", ', "a\r\nb\rc\nd", "back\\slash\\", "NA", ""]
    pairs = [(qa_id, text, text, text, "") for qa_id, text in enumerate(edge_cases, 1)]
    rows = run(corpus.export_processed_corpus, qa_pairs=pairs)
    expected = {
        qa_id: (text, text, text, None) for qa_id, text in enumerate(edge_cases, 1)
    }
    assert (
        index_by_key(rows, "qa_id", "question", "answer", "link", "topic") == expected
    )


def test_applies_latest_edit_per_pair(run):
    def make_edit(edit_id, qa_id, seconds, question):
        return (
            edit_id,
            qa_id,
            make_timestamp(seconds),
            question is None,
            question,
            None,
            None,
            None,
        )

    edits = [
        make_edit(9, 1, 10, "earlier"),
        make_edit(3, 1, 20, "later"),
        make_edit(3, 1, 20, "later"),
        make_edit(4, 2, 10, "loses the tie"),
        make_edit(5, 2, 10, None),
        make_edit(6, 3, 10, None),
        make_edit(7, 3, 20, "back again"),
        make_edit(8, 77, 10, None),
        make_edit(1, 78, 10, "new"),
    ]
    rows = run(corpus.apply_corpus_edits, qa_pairs=CORPUS[:4], qa_edits=edits)
    assert index_by_key(rows, "qa_id", "question", "link", "edited_at") == {
        1: ("later", None, make_timestamp(20)),
        3: ("back again", None, make_timestamp(20)),
        4: ("ho khan uống thuốc gì", "L4", None),
        78: ("new", None, make_timestamp(10)),
    }
