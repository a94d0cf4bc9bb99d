"""Surface-level text statistics and hashed features for the quality classifier.

Non-ASCII bytes are treated as lowercase letters, so the statistics work for any script with space-separated words.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from askwave.llm.text_arrays import (
    ROW_BITS,
    SparseRows,
    TokenizedTexts,
    count_features,
    group_offsets,
    hash_windows,
    hash_words,
    group_indices,
    reduce_by_group,
    mix64,
    split_words,
)

SMALL, CAPITAL, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(6))
CHAR_CLASSES = {
    string.ascii_lowercase: SMALL,
    string.ascii_uppercase: CAPITAL,
    string.digits: DIGIT,
}
CHAR_CLASSES |= {".?!": STOP, ",;:'\"()-": PAUSE, string.whitespace: 0}

SIGNALS = (
    "n_words",
    "mean_length",
    "plain_share",
    "shouted_share",
    "symbol_share",
    "letterless_share",
    "stop_share",
    "stutter_share",
    "distinct_share",
    "fresh_phrase_share",
)
PHRASE_WORDS = 3


def measure(texts: pa.Array) -> list[np.ndarray]:
    """Compute the ``SIGNALS`` of each text. Shares are fractions of words, or of trigrams for ``fresh_phrase_share``."""
    words = split_words(texts)
    hashes, (first_class, tail_classes, last_class) = hash_words(words), _word_shapes(
        words
    )
    all_classes = first_class | tail_classes | last_class
    n_words = words.counts.clip(1)
    ngrams, ngram_counts = hash_windows(hashes, words.counts, PHRASE_WORDS)
    word_signals = {
        "mean_length": words.ends - words.starts,
        "plain_share": (all_classes & (DIGIT | SYMBOL) == 0)
        & (tail_classes & CAPITAL == 0),
        "shouted_share": tail_classes & CAPITAL > 0,
        "symbol_share": all_classes & SYMBOL > 0,
        "letterless_share": all_classes & (SMALL | CAPITAL) == 0,
        "stop_share": last_class == STOP,
        "stutter_share": hashes == _lag_within_group(hashes, words.counts),
    }
    signals = {
        name: reduce_by_group(values, words.counts) / n_words
        for name, values in word_signals.items()
    } | {
        "n_words": words.counts.astype(float),
        "distinct_share": _count_distinct(hashes, words.counts) / n_words,
        "fresh_phrase_share": _count_distinct(ngrams, ngram_counts)
        / ngram_counts.clip(1),
    }
    return [signals[name] for name in SIGNALS]


def extract_hashed_features(texts: pa.Array, bits: int) -> SparseRows:
    """Return ``sqrt(count / n_words)`` for each text's hashed words, word shapes, shape bigrams and repeat flags."""
    words = split_words(texts)
    hashes, (first_class, tail_classes, last_class) = hash_words(words), _word_shapes(
        words
    )
    shapes = (
        first_class
        | (tail_classes.astype(np.uint64) << 8)
        | (last_class.astype(np.uint64) << 16)
    )
    bigrams = (shapes << 24) | _lag_within_group(shapes, words.counts)
    repeats = (hashes == _lag_within_group(hashes, words.counts)) + np.uint64(1)
    rows = group_indices(words.counts).astype(np.uint32)
    feature_groups = (
        (rows, (mix64(group) >> 32).astype(np.uint32))
        for group in (hashes, shapes, bigrams, repeats)
    )
    counts = count_features(len(texts), bits, *feature_groups)
    return SparseRows(
        counts.sizes,
        counts.features,
        np.sqrt(counts.values / words.counts.repeat(counts.sizes)),
    )


def _word_shapes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return character-class bitmasks for each word's first byte, all subsequent bytes, and last byte."""
    lookup_table = np.repeat(np.array([SYMBOL, SMALL], np.uint8), 128)
    for characters, char_class in CHAR_CLASSES.items():
        lookup_table[list(characters.encode())] = char_class
    byte_classes = lookup_table.take(words.data)
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.ends - 1]
    byte_classes[words.starts] = 0
    return first_class, np.bitwise_or.reduceat(byte_classes, words.starts), last_class


def _lag_within_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    lagged = np.roll(values, 1)
    lagged[group_offsets(counts)[counts > 0]] = 0
    return lagged


def _count_distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    keys = np.sort(
        (group_indices(counts).view(np.uint64) << (64 - ROW_BITS))
        | (hashes >> ROW_BITS)
    )
    return reduce_by_group(keys != _lag_within_group(keys, counts), counts)
