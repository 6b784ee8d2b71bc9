"""A small linear-chain conditional random field in numpy.

Elements (lines, tokens) of many sequences lie one after another in flat
arrays; every element has a fixed number of feature ids, one per feature slot.
Fitting and decoding step through all sequences of a batch together, so the
number of numpy calls follows the longest sequence, not the number of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Steps:
    """Walks sequences side by side: at step t, the elements of those longer than t."""

    def __init__(self, lengths: np.ndarray):
        first = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        self.first = first[order]
        self.longest = int(lengths.max(initial=0))
        self.alive = np.searchsorted(-lengths[order], -np.arange(self.longest + 1), side="left")

    def at(self, t: int) -> np.ndarray:
        return self.first[:self.alive[t]] + t


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + np.squeeze(top, axis)


@dataclass
class LinearChainCrf:
    """Weights: features x labels, labels x labels (from, to), and first labels."""

    emissions: np.ndarray
    transitions: np.ndarray
    starts: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = self.emissions[features[:, 0]].copy()
        for slot in range(1, features.shape[1]):
            total += self.emissions[features[:, slot]]
        return total

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely label of every element (Viterbi)."""
        labels = np.zeros(len(features), np.int8)
        steps = _Steps(np.asarray(lengths))
        if not steps.longest:
            return labels
        scores = self.scores(features)
        back = np.zeros(scores.shape, np.int8)
        best = scores[steps.at(0)] + self.starts
        for t in range(1, steps.longest):
            at = steps.at(t)
            paths = best[:len(at), :, None] + self.transitions
            back[at] = paths.argmax(axis=1)
            best[:len(at)] = paths.max(axis=1) + scores[at]
        last = best.argmax(axis=1)
        for t in range(steps.longest - 1, -1, -1):
            at = steps.at(t)
            labels[at] = last[:len(at)]
            last[:len(at)] = back[at, last[:len(at)]]
        return labels

    def _gradient(self, features: np.ndarray, labels: np.ndarray, steps: _Steps) -> list[np.ndarray]:
        scores, n_labels = self.scores(features), len(self.starts)
        ahead = np.zeros_like(scores)
        ahead[steps.at(0)] = scores[steps.at(0)] + self.starts
        for t in range(1, steps.longest):
            at = steps.at(t)
            ahead[at] = _log_sum(ahead[at - 1][:, :, None] + self.transitions, 1) + scores[at]
        behind = np.zeros_like(scores)
        for t in range(steps.longest - 1, 0, -1):
            at = steps.at(t)
            behind[at - 1] = _log_sum(self.transitions + (scores[at] + behind[at])[:, None, :], 2)
        total = _log_sum(ahead + behind, 1)
        surplus = np.exp(ahead + behind - total[:, None])
        surplus[np.arange(len(labels)), labels] -= 1
        moves = np.zeros_like(self.transitions)
        for t in range(1, steps.longest):
            at = steps.at(t)
            pair = (ahead[at - 1][:, :, None] + self.transitions + (scores[at] + behind[at])[:, None, :]
                    - total[at][:, None, None])
            moves += np.exp(pair).sum(axis=0)
            np.subtract.at(moves, (labels[at - 1], labels[at]), 1)
        weights = np.zeros_like(self.emissions)
        for slot in range(features.shape[1]):
            for label in range(n_labels):
                weights[:, label] += np.bincount(features[:, slot], surplus[:, label], len(weights))
        return [weights, moves, surplus[steps.at(0)].sum(axis=0)]


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_features: int, n_labels: int,
        rounds: int = 120, rate: float = 0.15, decay: float = 1e-3) -> LinearChainCrf:
    """Maximise the likelihood of labelled sequences with Adam, from zero weights."""
    model = LinearChainCrf(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels))
    steps = _Steps(np.asarray(lengths))
    if not steps.longest:
        return model
    weights = [model.emissions, model.transitions, model.starts]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1):
        for w, g, m, s in zip(weights, model._gradient(features, labels, steps), mean, square, strict=True):
            g = g / len(features) + decay * w
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** k)) / (np.sqrt(s / (1 - 0.99 ** k)) + 1e-9)
    return model
