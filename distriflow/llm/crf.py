"""Linear-chain conditional random fields over categorical features, in numpy.

Sequences lie one after the other in flat arrays. ``sizes`` has their lengths; every position has one feature index for
each feature, and a score for each state is the sum of the weights at these indices. All sequences advance together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Weights of a model: ``features`` (index, state), ``moves`` (state, next state) and ``starts`` (state)."""

    features: np.ndarray
    moves: np.ndarray
    starts: np.ndarray

    def scores(self, indices: np.ndarray) -> np.ndarray:
        return self.features[indices].sum(axis=1)


def _steps(sizes: np.ndarray) -> list[np.ndarray]:
    """For each step the flat places of the sequences that last so long, the longest sequences first."""
    order = np.argsort(-sizes, kind="stable")
    begins = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max(initial=0))
    lasting = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(longest), side="right")
    return [begins[:count] + step for step, count in enumerate(lasting)]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def forward_backward(chain: Chain, scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each state at each position, and the expected number of each move over all sequences."""
    steps = _steps(sizes)
    forward, backward = scores.copy(), np.zeros_like(scores)
    expected = np.zeros_like(chain.moves)
    if not steps:
        return forward, expected
    forward[steps[0]] += chain.starts
    for before, now in zip(steps, steps[1:]):
        forward[now] += _log_sum(forward[before[: len(now)]][:, :, None] + chain.moves, 1)
    for before, now in reversed(list(zip(steps, steps[1:]))):
        before = before[: len(now)]
        onward = chain.moves + (scores[now] + backward[now])[:, None, :]
        backward[before] = _log_sum(onward, 2)
        joint = forward[before][:, :, None] + onward
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward + backward
    both = np.exp(both - both.max(axis=1, keepdims=True))
    return both / both.sum(axis=1, keepdims=True), expected


def viterbi(chain: Chain, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The likeliest states of all sequences."""
    steps = _steps(sizes)
    best, came_from = scores.copy(), np.zeros(scores.shape, np.int64)
    states = np.zeros(len(scores), np.int64)
    if not steps:
        return states
    best[steps[0]] += chain.starts
    for before, now in zip(steps, steps[1:]):
        reached = best[before[: len(now)]][:, :, None] + chain.moves
        came_from[now] = reached.argmax(axis=1)
        best[now] += reached.max(axis=1)
    for k in range(len(steps) - 1, -1, -1):
        now = steps[k]
        going = len(steps[k + 1]) if k + 1 < len(steps) else 0
        states[now[going:]] = best[now[going:]].argmax(axis=1)
        if going:
            after = steps[k + 1]
            states[now[:going]] = came_from[after, states[after]]
    return states


def fit(indices: np.ndarray, states: np.ndarray, sizes: np.ndarray, n_indices: int, n_states: int,
        rounds: int = 120, rate: float = 0.15, penalty: float = 1e-4) -> Chain:
    """Train on labelled sequences by gradient ascent of the mean log-likelihood (Adam), with an L2 penalty."""
    total = max(1, len(states))
    observed = np.zeros((n_indices, n_states))
    np.add.at(observed, (indices, states[:, None]), 1.0)
    firsts = (np.cumsum(sizes) - sizes)[sizes > 0]
    inside = np.ones(len(states), bool)
    inside[firsts] = False
    later = np.flatnonzero(inside)
    moves, starts = np.zeros((n_states, n_states)), np.bincount(states[firsts], minlength=n_states).astype(float)
    np.add.at(moves, (states[later - 1], states[later]), 1.0)
    target = [observed, moves, starts]
    weights = [np.zeros_like(part) for part in target]
    mean, square = [np.zeros_like(part) for part in target], [np.zeros_like(part) for part in target]
    for turn in range(1, rounds + 1):
        chain = Chain(*weights)
        shares, expected = forward_backward(chain, chain.scores(indices), sizes)
        counted = np.stack(
            [np.bincount(indices.ravel(), np.repeat(shares[:, s], indices.shape[1]), n_indices) for s in range(n_states)], 1
        )
        for k, part in enumerate((counted, expected, shares[firsts].sum(axis=0))):
            slope = (target[k] - part) / total - penalty * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            weights[k] = weights[k] + rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-8)
    return Chain(*weights)
