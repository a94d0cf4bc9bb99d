"""Normalization and tokenization of question and answer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    trim,
    unhex,
)

# Cleaning patterns, in the order they are applied. Java's \w is ASCII only, so word characters
# use explicit Unicode classes; the d flag makes LF the only line terminator.
MARKUP_TAG = r"<[^>]+>"
ADDRESS_LINE = r"(?md)^https?://.*[\r\n]*"
SYMBOLS_AND_SPACES = r"[^\p{L}\p{N}_.:,?]+"
LATER_QUESTION = r"(?<=[.?])[^.?]*+\?"
DOT_RUN = r"\.{2,3}"

TERM = r"[\p{L}\p{N}_]{2,}"
OUTER_SPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def clean_text(text: Column | str, keep_later_questions: bool = False) -> Column:
    """Normalize question text for indexing and querying.

    Removes markup tags, lines starting with a URL, and symbols, and normalizes case and whitespace.
    A question that follows a period or another question is also removed, unless ``keep_later_questions``
    is set. Not idempotent, so apply it only once: four dots become two, and a second pass makes them one.
    """
    text = lower(regexp_replace(text, MARKUP_TAG, ""))
    text = regexp_replace(
        regexp_replace(text, ADDRESS_LINE, ""), SYMBOLS_AND_SPACES, " "
    )
    if not keep_later_questions:
        text = regexp_replace(text, LATER_QUESTION, "")
    return regexp_replace(trim(text), DOT_RUN, ".")


def clean_text_light(text: Column | str) -> Column:
    """Lowercase the text and replace periods with commas, without removing any content."""
    return replace(lower(text), lit("."), lit(","))


def tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens in order. A token is a run of two or more letters, numbers or underscores."""
    return regexp_extract_all(lower(text), lit(TERM), 0)


def strip_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, OUTER_SPACE, "")


def text_key(text: Column | str) -> Column:
    """Hash text to a 32-byte SHA-256 key, so that joins and aggregations don't shuffle the full text."""
    return unhex(sha2(text, 256))
