"""Tests that vectorized splitting and hashing match a row-by-row Python implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from askwave.llm import text_arrays
from askwave.llm.sketches import exact_shingles, hash_shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    "\x1c",
    "\xa0",
    " ",
    " ",
    "\t",
    "\v",
    "\r\n",
    "eightchr",
    "sixteencharacter",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=8,
)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().split() for text in texts]
    words = text_arrays.split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    all_words = [word for text_words in expected for word in text_words]
    hashes = text_arrays.hash_words(words).tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_exact_overlap(texts, width):
    hashes, sizes = hash_shingles(pa.array(texts, pa.string()), width)
    hashed = [set(part.tolist()) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    exact = [exact_shingles((text or "").encode(), width) for text in texts]
    assert sizes.tolist() == [len(shingles) for shingles in exact]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_split_batch_preserves_rows_and_limits_chunk_size():
    texts = ["x" * 3_000_000, None, *[""] * 10_000, *["y" * 1_000] * 3_000]
    chunks = list(text_arrays.split_batch(pa.record_batch({"text": texts})))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) <= 2**text_arrays.ROW_BITS
