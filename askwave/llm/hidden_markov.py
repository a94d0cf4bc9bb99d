"""The forward-backward algorithm for hidden Markov models, vectorized over batches of sequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from askwave.llm.text_arrays import (
    group_offsets,
    group_indices,
    reduce_by_group,
    ranges,
    chunk_ranges,
)

GROUP_SYMBOLS = 400_000


class HiddenMarkovModel(NamedTuple):
    """Initial, transition and emission probabilities.

    Indexed as ``start[state]``, ``moves[state, next_state]`` and ``emissions[symbol, state]``.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray


class _PackedSequences(NamedTuple):
    """Sequences packed in time-major order, longest first, so each time step is one contiguous slice."""

    rows: np.ndarray
    symbols: np.ndarray
    steps: list[slice]
    places: np.ndarray


def log10_likelihoods(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each sequence's log10 likelihood, marginalized over all state paths. Sequences must be non-empty."""
    result = np.empty(len(lengths))
    for batch in _pack_sequences(symbols, lengths):
        scales = _forward(model, batch)[1]
        result[batch.rows] = reduce_by_group(
            np.log10(scales)[batch.places], lengths[batch.rows]
        )
    return result


def expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> HiddenMarkovModel:
    """Compute the expected initial-state, transition and emission counts (the Baum-Welch E-step)."""
    start_counts, transition_counts, emission_counts = (
        np.zeros(probs.shape) for probs in model
    )
    for batch in _pack_sequences(symbols, lengths):
        state_probs = _forward(model, batch)[0]
        transition_counts += _backward(model, batch, state_probs)
        start_counts += state_probs[batch.steps[0]].sum(axis=0)
        for state in range(len(start_counts)):
            emission_counts[:, state] += np.bincount(
                batch.symbols, state_probs[:, state], len(emission_counts)
            )
    return HiddenMarkovModel(start_counts, transition_counts, emission_counts)


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> Iterator[_PackedSequences]:
    offsets = group_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    for start, end in chunk_ranges(lengths[order], GROUP_SYMBOLS):
        rows = order[start:end]
        batch_lengths = lengths[rows]
        n_active = np.searchsorted(-batch_lengths, -np.arange(batch_lengths[0]))
        step_bounds = np.append(0, np.cumsum(n_active))
        packed_indices = step_bounds[ranges(0, batch_lengths)] + group_indices(
            batch_lengths
        )
        packed_symbols = np.empty(len(packed_indices), np.intp)
        packed_symbols[packed_indices] = symbols[ranges(offsets[rows], batch_lengths)]
        yield _PackedSequences(
            rows,
            packed_symbols,
            [slice(*pair) for pair in pairwise(step_bounds.tolist())],
            packed_indices,
        )


def _forward(
    model: HiddenMarkovModel, batch: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filtered state probabilities and scaling factors (each symbol's probability given earlier ones)."""
    state_probs = model.emissions.take(batch.symbols, axis=0)
    scales = np.empty(len(state_probs), state_probs.dtype)
    predicted_probs = model.start[None, :]
    ones = np.ones_like(model.moves)
    for step in batch.steps:
        step_probs = state_probs[step]
        step_probs *= predicted_probs[: len(step_probs)]
        row_sums = step_probs.dot(ones)
        step_probs /= row_sums
        scales[step] = row_sums[:, 0]
        predicted_probs = step_probs.dot(model.moves)
    return state_probs, scales


def _backward(
    model: HiddenMarkovModel, batch: _PackedSequences, state_probs: np.ndarray
) -> np.ndarray:
    """Smooth ``state_probs`` in place by conditioning on later symbols, and return the expected transition counts."""
    transition_weights = np.zeros(model.moves.shape)
    transitions_transposed = model.moves.T.copy()
    for step, prev_step in pairwise(reversed(batch.steps)):
        step_probs = state_probs[step]
        prev_probs = state_probs[prev_step.start : prev_step.start + len(step_probs)]
        smoothing_ratio = step_probs / prev_probs.dot(model.moves)
        transition_weights += prev_probs.T.dot(smoothing_ratio)
        prev_probs *= smoothing_ratio.dot(transitions_transposed)
    return transition_weights * model.moves
