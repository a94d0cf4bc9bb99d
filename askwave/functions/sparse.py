"""Dot products between two blocks of sparse unit vectors, computed in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of products per chunk; small enough to fit in the CPU cache.
PIECE = 1 << 17
# Cost of each query term within a chunk, since every term widens the weight lookup table.
TERM_COST = 128
# Bounds are fixed-point multiples of 1 / UNIT, rounded conservatively.
UNIT_BITS = 21
UNIT = 1 << UNIT_BITS - 1


@dataclass(frozen=True)
class SparseVectors:
    """CSR-style vectors: vector ``i`` has ``sizes[i]`` (row, term ID, weight) entries at offset ``starts[i]``."""

    starts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def tails(self) -> np.ndarray:
        """Return an upper bound on the L2 norm of the vector suffix starting at each entry."""
        squares = np.ceil(np.square(self.weights * UNIT)).astype(np.int64)
        prefix_sums = np.cumsum(squares)
        return (
            np.sqrt(
                prefix_sums[(self.starts + self.sizes - 1)[self.rows]]
                - prefix_sums
                + squares
                + 1
            )
            / UNIT
        )


def align_on_shared_terms(
    queries: pa.Table, docs: pa.Table
) -> tuple[SparseVectors, SparseVectors]:
    """Build L2-normalized vectors from each table's ``terms`` and ``weights``, then drop terms not in both tables."""
    query_dict, doc_dict = (
        _flatten_and_encode(table, "terms") for table in (queries, docs)
    )
    doc_terms = doc_dict.indices.to_numpy()
    query_terms = (
        pc.index_in(query_dict.dictionary, doc_dict.dictionary)
        .fill_null(-1)
        .take(query_dict.indices)
    )
    query_terms = query_terms.to_numpy()
    is_shared = np.zeros(len(doc_dict.dictionary) + 1, bool)
    is_shared[query_terms[query_terms >= 0]] = True

    def build_vectors(table: pa.Table, terms: np.ndarray) -> SparseVectors:
        mask = is_shared[terms]
        weights = _flatten_and_encode(table, "weights").dictionary_decode().to_numpy()
        rows = np.repeat(
            np.arange(len(table)),
            pc.list_value_length(table["terms"]).fill_null(0).to_numpy(),
        )
        norms = np.sqrt(np.bincount(rows, weights * weights))
        rows = rows[mask]
        sizes = np.bincount(rows, minlength=len(table))
        weights = weights[mask] / norms[rows]
        return SparseVectors(
            np.cumsum(sizes) - sizes, sizes, rows, terms[mask].astype(np.int64), weights
        )

    return build_vectors(queries, query_terms), build_vectors(docs, doc_terms)


def generate_candidate_pairs(
    queries: SparseVectors,
    docs: SparseVectors,
    min_scores: np.ndarray,
    prune_ratio: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and document row indices for every pair that may reach its query's minimum score.

    All pairs for a query are yielded in the same chunk.
    """
    keys = docs.terms << UNIT_BITS | UNIT - np.ceil(
        docs.tails().clip(0, 1) * UNIT
    ).astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    postings = docs.rows[order] << UNIT_BITS
    weights = docs.weights[order] * UNIT

    min_suffix_norms = prune_ratio * min_scores[queries.rows] / queries.tails()
    probes = np.flatnonzero(min_suffix_norms <= 1)
    rows = queries.rows[probes]
    terms = queries.terms[probes]
    probe_weights = queries.weights[probes]
    posting_starts = np.append(0, np.cumsum(np.bincount(docs.terms)))[terms]
    max_keys = terms << UNIT_BITS | UNIT - (min_suffix_norms[probes] * UNIT).astype(
        np.int64
    )
    lengths = np.searchsorted(keys, max_keys, "right") - posting_starts

    min_partial_scores = ((1 - prune_ratio) * min_scores * UNIT).astype(np.int64)
    row_bits = len(docs.sizes).bit_length()
    for query_range in _chunk_by_cost(np.bincount(rows, lengths)):
        chunk = slice(*np.searchsorted(rows, [query_range.start, query_range.stop]))
        posting_idx = _concat_ranges(posting_starts[chunk], lengths[chunk])
        if not len(posting_idx):
            continue
        # Pack both row indices and the product into one integer so that a single sort groups products by pair.
        packed = (
            np.repeat(probe_weights[chunk], lengths[chunk]) * weights[posting_idx]
        ).astype(np.int64)
        packed += postings[posting_idx]
        packed += np.repeat((rows[chunk] << row_bits + UNIT_BITS) + 1, lengths[chunk])
        packed.sort()
        pairs = packed >> UNIT_BITS
        ends = np.flatnonzero(np.append(pairs[1:] != pairs[:-1], True))
        pairs = pairs[ends]
        partial_scores = np.diff(
            np.cumsum(packed & (1 << UNIT_BITS) - 1)[ends], prepend=0
        )
        pairs = pairs[partial_scores >= min_partial_scores[pairs >> row_bits]]
        yield pairs >> row_bits, pairs & (1 << row_bits) - 1


def dot_products(
    queries: SparseVectors, docs: SparseVectors, rows: np.ndarray, doc_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each query ``rows[i]`` with document ``doc_rows[i]``. ``rows`` must be sorted."""
    scores = np.zeros(len(rows))
    sizes = docs.sizes[doc_rows]
    is_first = np.diff(rows, prepend=-1) > 0
    for chunk in _chunk_by_cost(
        sizes + TERM_COST * is_first * (queries.sizes[rows] + 1)
    ):
        q_rows, lookup_rows = np.unique(rows[chunk], return_inverse=True)
        q_idx = _concat_ranges(queries.starts[q_rows], queries.sizes[q_rows])
        slots = np.zeros(queries.terms[q_idx].max(initial=0) + 2, np.int32)
        slots[queries.terms[q_idx]] = np.arange(1, len(q_idx) + 1)
        lookup = np.zeros((len(q_rows), len(q_idx) + 1))
        lookup[
            np.repeat(np.arange(len(q_rows)), queries.sizes[q_rows]),
            slots[queries.terms[q_idx]],
        ] = queries.weights[q_idx]

        doc_idx = _concat_ranges(docs.starts[doc_rows[chunk]], sizes[chunk])
        flat_idx = np.repeat(lookup_rows * lookup.shape[1], sizes[chunk]) + slots.take(
            docs.terms[doc_idx], mode="clip"
        )
        pair_idx = np.repeat(np.arange(len(lookup_rows)), sizes[chunk])
        scores[chunk] = np.bincount(
            pair_idx, lookup.take(flat_idx) * docs.weights[doc_idx], len(lookup_rows)
        )
    return scores


def _flatten_and_encode(table: pa.Table, name: str) -> pa.DictionaryArray:
    return table[name].combine_chunks().flatten().dictionary_encode()


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _chunk_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Yield contiguous slices with a total cost of at most ``PIECE``; an item over the limit gets its own slice."""
    prefix_sums, start = np.cumsum(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            np.searchsorted(
                prefix_sums, prefix_sums[start] - costs[start] + PIECE, "right"
            ),
        )
        yield slice(start, stop)
        start = stop
