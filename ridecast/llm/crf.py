"""Linear-chain conditional random fields in numpy, over many sequences at once.

Sequences lie one after the other in flat arrays; ``bounds`` says where each
begins and the last one ends. A feature is a row of the weight table. Each word
has the features between two entries of ``cuts``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _steps(bounds: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Sequence starts, longest first, and how many sequences still run at each step."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    running = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    return bounds[:-1][order], running.tolist()


@dataclass
class Chain:
    """Feature weights (features x labels) and transition weights (labels x labels)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Score of every label for every word. Each word needs one feature at least."""
        return np.add.reduceat(self.weights[features], cuts[:-1], axis=0)

    def marginals(self, scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each word's label probabilities, and the expected number of each transition."""
        seen = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.transitions)
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        starts, running = _steps(bounds)
        for t, n in enumerate(running):
            at = starts[:n] + t
            now = seen[at] if t == 0 else (forward[at - 1] @ move) * seen[at]
            forward[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(running) - 1, 0, -1):
            at = starts[:running[t]] + t
            now = (seen[at] * backward[at]) @ move.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        found = forward * backward
        found /= found.sum(axis=1, keepdims=True)
        inner = np.ones(len(seen), bool)
        inner[bounds[:-1][np.diff(bounds) > 0]] = False
        after = np.flatnonzero(inner)
        left, right = forward[after - 1], seen[after] * backward[after]
        scale = ((left @ move) * right).sum(axis=1, keepdims=True)
        return found, (left / scale).T @ right * move

    def best_labels(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi: the labels of the best path through every sequence."""
        best, back = scores.copy(), np.zeros(scores.shape, np.int32)
        starts, running = _steps(bounds)
        for t, n in enumerate(running[1:], 1):
            at = starts[:n] + t
            paths = best[at - 1][:, :, None] + self.transitions
            back[at] = paths.argmax(axis=1)
            best[at] += paths.max(axis=1)
        labels = np.zeros(len(scores), np.int32)
        ends = bounds[1:][np.diff(bounds) > 0] - 1
        labels[ends] = best[ends].argmax(axis=1)
        for t in range(len(running) - 1, 0, -1):
            at = starts[:running[t]] + t
            labels[at - 1] = back[at, labels[at]]
        return labels


def fit(features: np.ndarray, cuts: np.ndarray, bounds: np.ndarray, labels: np.ndarray, n_features: int, n_labels: int,
        rounds: int = 60, rate: float = 0.2, decay: float = 1e-3) -> Chain:
    """Maximize the likelihood of ``labels`` by gradient steps with adaptive rates."""
    chain = Chain(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    truth = np.eye(n_labels)[labels]
    inner = np.ones(len(labels), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    after = np.flatnonzero(inner)
    moves = truth[after - 1].T @ truth[after]
    word = np.repeat(np.arange(len(labels)), np.diff(cuts))
    state = [[value, np.zeros_like(value), np.zeros_like(value)] for value in (chain.weights, chain.transitions)]
    for step in range(1, rounds + 1):
        found, expected = chain.marginals(chain.emissions(features, cuts), bounds)
        miss = truth - found
        slopes = (np.stack([np.bincount(features, miss[word, k], n_features) for k in range(n_labels)], axis=1), moves - expected)
        for (value, mean, spread), slope in zip(state, slopes, strict=True):
            slope = slope - decay * len(bounds) * value
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            value += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return chain
