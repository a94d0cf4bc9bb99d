"""Filter, split and apply edits to the corpus of question-answer pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    conv,
    isnotnull,
    lit,
    md5,
    sort_array,
    struct,
    substring,
    when,
)

from askwave.functions.text import clean_text, tokenize
from askwave.plans.skew import latest_per_key

REQUIRED_FIELDS = ("question", "answer", "link")
PAIR_FIELDS = (*REQUIRED_FIELDS, "topic")

# The fraction of complete rows held out for testing, and the seed of the split hash.
TEST_FRACTION = 0.2
SEED = 42

HASH_DIGITS = 8
HASH_RANGE = 16**HASH_DIGITS
# An exact split extends the hash prefix by PREFIX_DIGITS at a time, until at most MAX_SORTED_HASHES remain to sort.
PREFIX_DIGITS = 3
MAX_SORTED_HASHES = 100_000


def is_complete() -> Column:
    """Check whether a pair has all required fields; empty strings count as present."""
    has_question, has_answer, has_link = (isnotnull(name) for name in REQUIRED_FIELDS)
    return has_question & has_answer & has_link


def drop_incomplete(pairs: DataFrame) -> DataFrame:
    return pairs.filter(is_complete())


def lot(id_cols: Sequence[str] = ("qa_id",), seed: int = SEED) -> Column:
    """Return the split hash: a seeded hash of a row's id, independent of row order and partitioning."""
    return md5(
        concat_ws(":", lit(str(seed)), *(col(name).cast("string") for name in id_cols))
    )


def split_hash_value(seed: int = SEED) -> Column:
    """Return the leading digits of the split hash as an integer below ``HASH_RANGE``."""
    return conv(substring(lot(seed=seed), 1, HASH_DIGITS), 16, 10).cast("bigint")


def with_split(
    pairs: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: dropped, test or train. A pair's assignment is stable as the corpus changes."""
    is_test = split_hash_value(seed) < int(test_fraction * HASH_RANGE)
    return pairs.withColumn(
        "split",
        when(~is_complete(), "dropped").when(is_test, "test").otherwise("train"),
    )


def train_test_split(
    pairs: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets assigned by ``with_split``."""
    return separate_splits(with_split(pairs, test_fraction, seed))


def separate_splits(split_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    train, test = (
        split_pairs.filter(col("split") == split).drop("split")
        for split in ("train", "test")
    )
    return train, test


def with_exact_split(
    pairs: DataFrame,
    id_cols: Sequence[str] = ("qa_id",),
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the complete pairs with ``split``, assigning exactly ``test_fraction`` of them, rounded up, to test.

    Split hashes are counted by prefix, and only those that share the cutoff row's prefix are sorted.
    The pairs themselves are compared with the cutoff row and never shuffled.
    """
    complete = drop_incomplete(pairs)
    cutoff_row = _find_split_cutoff(
        complete.select(lot(id_cols, seed).alias("lot"), *id_cols),
        Fraction(str(test_fraction)),
    )
    if cutoff_row is None:
        return complete.withColumn("split", lit("train"))
    cutoff = struct(
        *(lit(value).alias(name) for name, value in cutoff_row.asDict().items())
    )
    is_test = struct(lot(id_cols, seed).alias("lot"), *id_cols) <= cutoff
    return complete.withColumn("split", when(is_test, "test").otherwise("train"))


def _find_split_cutoff(hashes: DataFrame, fraction: Fraction) -> Row | None:
    """Find the last row in the lowest ``fraction`` of the hashes, rounded up, by narrowing down its prefix."""
    prefix, target_rank = "", None
    while True:
        next_prefix = substring("lot", 1, len(prefix) + PREFIX_DIGITS)
        counts = sorted(
            hashes.filter(col("lot").startswith(prefix))
            .groupBy(next_prefix)
            .count()
            .collect()
        )
        target_rank = target_rank or math.ceil(
            fraction * sum(size for _, size in counts)
        )
        if not target_rank:
            return None
        for prefix, size in counts:
            if target_rank <= size:
                break
            target_rank -= size
        if size <= MAX_SORTED_HASHES or len(counts) == 1:
            return (
                hashes.filter(col("lot").startswith(prefix))
                .orderBy(*hashes.columns)
                .offset(target_rank - 1)
                .first()
            )


def as_revisions(pairs: DataFrame) -> DataFrame:
    """Convert unedited pairs to the edit schema, with null ``ts`` and ``edit_id`` so any edit supersedes them."""
    return pairs.select(
        lit(None).cast("bigint").alias("edit_id"),
        "qa_id",
        lit(None).cast("timestamp").alias("ts"),
        lit(False).alias("is_deleted"),
        *PAIR_FIELDS,
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit of each pair, breaking timestamp ties by the highest ``edit_id``."""
    return latest_per_key(edits, ["qa_id"], ["ts", "edit_id"])


def get_active_pairs(revisions: DataFrame) -> DataFrame:
    """Return the pairs that are not deleted, given the current revision of each."""
    return revisions.filter(~col("is_deleted")).drop("is_deleted")


def apply_edits(pairs: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to the corpus as upserts and deletes. An edit replaces the whole pair, including with nulls."""
    unedited = pairs.join(edits.select("qa_id").distinct(), "qa_id", "left_anti")
    edited = get_active_pairs(get_latest_edits(edits))
    return unedited.select("qa_id", *PAIR_FIELDS).union(
        edited.select("qa_id", *PAIR_FIELDS)
    )


def find_cleaning_losses(pairs: DataFrame) -> DataFrame:
    """Return the questions that lose terms when cleaning removes follow-up questions, with the lost terms."""
    terms = pairs.filter(col("question").contains("?")).select(
        "qa_id",
        tokenize(clean_text("question", keep_later_questions=True)).alias("before"),
        tokenize(clean_text("question")).alias("after"),
    )
    return terms.filter(F.size("after") < F.size("before")).select(
        "qa_id",
        F.size("before").cast("bigint").alias("n_before"),
        F.size("after").cast("bigint").alias("n_after"),
        sort_array(array_except("before", "after")).alias("lost_terms"),
    )
