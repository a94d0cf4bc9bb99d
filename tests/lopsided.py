"""Synthetic skewed tables in which one hot key holds a third of the rows, with nulls and duplicates throughout."""

from __future__ import annotations

import random
from pathlib import Path

from tests.tables import make_timestamp, write_tables

EDGE_CASE_TEXTS = [None, "", " ", "@#$", "Không thể nhận diện", "<b>w1</b> W2. w3?"]
N_SUBJECTS, N_TOPICS, N_PAGES = 60, 4, 80


def write_skewed_tables(data_dir: Path) -> str:
    rng = random.Random(0)

    def generate_question(subject: int) -> str:
        """Combine subject, topic and common words. Subjects outside the stored range match only weakly."""
        subject_words = [f"s{subject}x{n}" for n in rng.sample(range(4), 3)]
        topic_words = [f"t{subject % N_TOPICS}x{rng.randrange(8)}" for _ in range(2)]
        return " ".join(
            [*subject_words, *topic_words, *(f"w{rng.randrange(40)}" for _ in range(3))]
        )

    def generate_text(row_id: int, hot_question: str) -> str | None:
        if row_id % 3 == 0:
            return hot_question
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if row_id % 10 == 1
            else generate_question(rng.randrange(3 * N_SUBJECTS))
        )

    def sample_page() -> str | None:
        return rng.choice(
            ["page0"] * 10 + [None] + [f"page{rng.randrange(N_PAGES)}"] * 19
        )

    hot_question, qa_pairs = generate_question(0), []
    for qa_id in range(600):
        subject = (
            0
            if qa_id % 3 == 0
            else 1_000 + qa_id if qa_id % 7 == 0 else rng.randrange(N_SUBJECTS)
        )
        question = (
            hot_question
            if qa_id % 3 == 0
            else (
                rng.choice(EDGE_CASE_TEXTS)
                if qa_id % 20 == 1
                else generate_question(subject)
            )
        )
        topic = None if qa_id % 8 == 0 else f"topic{subject % N_TOPICS}"
        qa_pairs.append((qa_id, question, f"answer {subject}", f"page{subject}", topic))

    transcripts = [
        (
            row_id,
            None,
            make_timestamp(row_id * 700),
            generate_text(row_id, hot_question),
        )
        for row_id in range(500)
    ]
    audio_packets = [
        (
            0 if seq % 3 == 0 else seq // 50,
            seq,
            make_timestamp(seq + rng.uniform(-2, 2)),
            rng.choice(["a", "a", "b", None]),
            None,
        )
        for seq in range(900)
    ]
    return write_tables(
        data_dir,
        qa_pairs=qa_pairs,
        typed_questions=[
            (row_id, None, make_timestamp(row_id), generate_text(row_id, hot_question))
            for row_id in range(200)
        ],
        transcripts=transcripts + transcripts[::7],
        audio_packets=audio_packets + audio_packets[::7],
        page_links=[(sample_page(), sample_page()) for _ in range(400)],
        edge_lines=[
            (row_id, f"{sample_page() or ''}\t{sample_page() or 'new'}")
            for row_id in range(150)
        ],
        source_pages=[(None,), ("page0",), ("page0",), ("unknown",)],
    )
