"""Tests that formatted conversations round-trip exactly. All turns and attachments are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from askwave.llm import chat
from tests.compare import index_by_key, collect_rows
from tests.llm.texts import table

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "<|image|>",
    "<",
    "|",
    chat.ESCAPE,
    "\\",
    "$0",
    "\n",
    "🙂",
    "ok",
]


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def test_renders_ordered_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "a.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "d", "pages": 2}
    rows = [
        (
            1,
            1,
            "assistant",
            [
                *make_text_parts("A cat."),
                {"type": "image"},
                {"type": "novel", "text": "Yes"},
                None,
            ],
        ),
        (1, 0, "user", [image, *make_text_parts("What 🙂?"), audio, document]),
    ]
    (row,) = collect_rows(chat.format_conversations(table(spark, rows, SCHEMA)))
    assert row["text"] == (
        "<|im_start|>user<|im_sep|><|image|>What 🙂?<|audio|><|document|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>A cat.<|image|>Yes<|im_end|>"
    )
    attachments = [
        (part["turn"], part["uri"], part["n_tokens"]) for part in row["attachments"]
    ]
    assert attachments == [
        (0, "cat.png", 3),
        (0, "a.wav", 38),
        (0, "d", 512),
        (1, None, 1),
    ]
    assert all(
        row["text"].startswith(f"<|{part['type']}|>", part["start"])
        for part in row["attachments"]
    )
    assert [
        row["text"][span["start"] :][: span["length"]] for span in row["loss_spans"]
    ] == ["A cat.", "Yes"]
    assert (row["n_turns"], row["n_tokens"]) == (2, 2 * 4 + 7 + 3 + 38 + 512 + 1)


def test_visitor_subclass_supports_custom_part_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return chat.RenderedPart(lit("<|video|>"), part["seconds"] * 100)

    messages = table(
        spark, [(1, 0, "user", [{"type": "video", "seconds": 2.0}])], SCHEMA
    )
    (row,) = collect_rows(chat.format_conversations(messages, VideoPartVisitor()))
    assert [(part["type"], part["n_tokens"]) for part in row["attachments"]] == [
        ("video", 200)
    ]


def test_round_trips_adversarial_turns_and_splits_oversized_conversation(spark):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(5)))

    rows = [
        (
            rng.choice([0, n // 4]),
            n,
            rng.choice(["user", "assistant", None, make_adversarial_text()]),
            make_text_parts(make_adversarial_text(), make_adversarial_text(), None),
        )
        for n in range(600)
    ]
    rows += [
        (None, None, "user", make_text_parts("last")),
        (None, 1, "user", None),
        (None, 1, "assistant", []),
    ]
    rows += [(-2, 0, "assistant", make_text_parts("twice"))] * 2 + [
        (-3, 0, "assistant", make_text_parts("long <| " * 100_000))
    ]
    formatted = chat.format_conversations(
        table(spark, rng.sample(rows, len(rows)), SCHEMA), segment_bytes=2_000
    )

    turns_by_conversation = {}
    for conv_id, _, role, parts in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "")
    ):
        turns_by_conversation.setdefault(conv_id, []).append(
            (role or "", "".join(part["text"] or "" for part in parts or []))
        )
    expected = {}
    for conv_id, turns in turns_by_conversation.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    audited = collect_rows(chat.audit_conversations(formatted))
    assert (
        index_by_key(
            audited, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
        )
        == expected
    )

    segments = collect_rows(formatted.filter("conv_id = 0"))
    assert len(segments) > 5
    assert max(len(row["text"]) for row in segments) < 2_500


@pytest.mark.parametrize(
    "step", [lambda df: df, chat.audit_conversations], ids=["formatted", "audited"]
)
def test_empty_input_returns_no_rows(spark, step):
    assert collect_rows(step(chat.format_conversations(table(spark, [], SCHEMA)))) == []
