"""Tests that clustering cleans up each iteration's intermediate tables once they are no longer needed."""

import random

import pyarrow as pa

from askwave.models.themes import find_themes
from tests.scratch import collect_with_scratch_row_count


def test_only_first_and_last_iterations_remain_on_disk(spark):
    rng = random.Random(0)
    n_questions = 200
    n_terms = 30
    texts = [
        " ".join(f"word{term}" for term in rng.sample(range(n_terms), 5))
        for _ in range(n_questions)
    ]
    questions = spark.createDataFrame(
        pa.table({"query_id": range(n_questions), "text": texts})
    )
    members, n_scratch_rows = collect_with_scratch_row_count(
        spark, lambda: find_themes(questions, n_clusters=3).members
    )
    assert len(members) == n_questions
    assert n_scratch_rows <= 4 * n_questions + 3 * n_terms
