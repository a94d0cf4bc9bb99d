"""Column expressions and row filters shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so results are independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD)).cast("long")


def uniform(seed: int, *keys: Column) -> Column:
    """Hash ``seed`` and ``keys`` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(2**52)


def assign_fold(row_id: Column, n_folds: int) -> Column:
    """Assign a zero-based fold that other systems can reproduce: CRC-32 of the id string, modulo ``n_folds``."""
    return crc32(row_id.cast("string")) % n_folds


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each element of an array function in ``func``."""
    return transform(array(value), func)[0]


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id, text_hash, text`` and ``extra_cols``. The hash disambiguates null or duplicate ids."""
    text = col(text_col).cast("string")
    return docs.select(
        col(id_col).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols,
    )


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` (null-safe) and ``text_hash``."""
    keys = exclusions.select("doc_id", "text_hash").alias("unwanted")
    same_id = col(f"docs.`{id_col}`").eqNullSafe(col("unwanted.doc_id"))
    same_text = xxhash64(col(f"docs.`{text_col}`").cast("string")) == col(
        "unwanted.text_hash"
    )
    return docs.alias("docs").join(keys, same_id & same_text, "left_anti")
