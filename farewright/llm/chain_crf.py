"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from farewright.llm.common.words import lengths_to_offsets


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position label marginals and expected transition counts.

    ``emissions`` has one row of label scores per position, with all sequences concatenated.
    ``lengths`` holds the sequence lengths, which may be zero. ``transitions[a, b]`` scores the
    transition from label a to label b. Messages are normalized at every step for numerical
    stability, so sequences can be arbitrarily long.
    """
    # Pack rows in time-major order, longest sequence first, so each step is a contiguous slice.
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(len(emissions)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    packed_idx = step_offsets[time_steps] + np.repeat(length_rank, lengths)

    exp_emissions = np.empty_like(emissions)
    exp_emissions[packed_idx] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    ones = np.ones((len(exp_transitions), 1), emissions.dtype)
    offsets_view = memoryview(step_offsets)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current row slices for the sequences active at ``step``."""
        prev_start, start, stop = offsets_view[step - 1 : step + 2]
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    forward = exp_emissions.copy()
    for prev, curr in map(get_step_slices, range(1, len(batch_sizes))):
        message = (forward[prev] @ exp_transitions) * exp_emissions[curr]
        np.divide(message, message @ ones, out=forward[curr])
    backward = np.ones_like(exp_emissions)
    for prev, curr in map(get_step_slices, range(len(batch_sizes) - 1, 0, -1)):
        message = (backward[curr] * exp_emissions[curr]) @ exp_transitions.T
        np.divide(message, message @ ones, out=backward[prev])

    dst_idx = np.flatnonzero(time_steps)
    left = forward[packed_idx[dst_idx - 1]]
    right = (backward * exp_emissions)[packed_idx[dst_idx]]
    pair_counts = exp_transitions * (
        left.T @ (right / (((left @ exp_transitions) * right) @ ones))
    )
    marginals = (forward * backward)[packed_idx]
    return marginals / (marginals @ ones), pair_counts
