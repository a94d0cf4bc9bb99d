"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askwave.llm.text_arrays import (
    GOLDEN_RATIO_64,
    group_offsets,
    hash_windows,
    hash_words,
    reduce_by_group,
    mix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max
VALUE_BITS = 48


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    shingles, sizes = hash_windows(hash_words(words), words.counts, width)
    offsets = group_offsets(sizes)[sizes > 0]
    for text_shingles in np.split(shingles, offsets[1:]):
        text_shingles.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets] = True
    return shingles[is_first_occurrence], reduce_by_group(is_first_occurrence, sizes)


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles, for verifying a candidate pair without risk of hash collisions."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def compute_set_fingerprints(
    shingles: np.ndarray, sizes: np.ndarray
) -> list[np.ndarray]:
    """Return two order-independent 64-bit checksums for each shingle set."""
    return [
        reduce_by_group(values, sizes).view(np.int64)
        for values in (shingles, mix64(shingles))
    ]


def sketch(shingles: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Return ``n_bins`` values per set; two sets match in a bin with probability equal to their Jaccard similarity.

    Each round hashes every shingle to a bin and a value. A bin keeps its minimum value, and earlier
    rounds take precedence, so a sketch is complete once it has no empty bin; a large set needs one round.
    Each of the last ``n_bins`` rounds assigns all shingles to a single bin, so every bin gets filled.
    Because a round uses each shingle only once, the estimate is at least as concentrated as classic MinHash.
    """
    bins = np.full((len(sizes), n_bins), EMPTY_BIN)
    pending_rows = np.flatnonzero(sizes)
    sizes = sizes[sizes > 0]
    salts = np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for round_idx, salt in enumerate(salts):
        if not len(pending_rows):
            break
        hashes = mix64(shingles + salt)
        bin_idx = (
            (((hashes >> 32) * n_bins) >> 32).view(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = (hashes & ((1 << VALUE_BITS) - 1)) | (round_idx << VALUE_BITS)
        np.minimum.at(
            bins.reshape(-1), (pending_rows * n_bins).repeat(sizes) + bin_idx, values
        )
        has_empty_bin = bins[pending_rows].max(axis=1) == EMPTY_BIN
        shingles = shingles[has_empty_bin.repeat(sizes)]
        pending_rows = pending_rows[has_empty_bin]
        sizes = sizes[has_empty_bin]
    return bins


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per sketch and band of adjacent bins. The hash includes the band index."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for values in np.moveaxis(sketches.reshape(len(sketches), n_bands, -1), 2, 0):
        keys = mix64(keys + values)
    return keys.view(np.int64)
