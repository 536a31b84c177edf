import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from farewright.llm.chain_crf import forward_backward
from farewright.llm.language_id import fit_languages


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for chain in np.split(np.arange(len(emissions)), np.cumsum(lengths)):
        paths = [list(path) for path in product(range(3), repeat=len(chain))]
        path_weights = np.exp(
            [
                emissions[chain, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[chain, path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    actual = forward_backward(emissions, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_long_chain_with_extreme_scores_does_not_underflow():
    emissions = (
        np.random.default_rng(1).normal(scale=500, size=(20_000, 4)).astype(np.float32)
    )
    marginals, transition_counts = forward_backward(
        emissions, np.array([20_000]), 5 * np.eye(4)
    )
    assert np.allclose(
        marginals.sum(axis=1), 1
    ) and transition_counts.sum() == pytest.approx(19_999, rel=1e-3)
