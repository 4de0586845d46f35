"""Linear-chain conditional random field in numpy, for batches of sequences.

A sequence's elements have numbered features, each with a weight for each
label, and neighbouring labels have a transition weight.  All sequences of a
batch move along together, one step of numpy per position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainField:
    """Weights by feature and label, by pair of neighbouring labels, and of the
    first label."""

    features: np.ndarray
    transitions: np.ndarray
    first: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Label scores of elements from rows of feature numbers."""
        total = np.zeros((len(features), self.features.shape[1]), dtype=self.features.dtype)
        for column in features.T:
            total += self.features[column]
        return total

    def best_labels(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi: most probable labels of sequences x positions x labels."""
        n, steps, _ = scores.shape
        best, came = scores[:, 0] + self.first, np.zeros(scores.shape, dtype=np.int16)
        for t in range(1, steps):
            paths = best[:, :, None] + self.transitions
            came[:, t] = paths.argmax(axis=1)
            best = np.where((t < lengths)[:, None], paths.max(axis=1) + scores[:, t], best)
        labels = np.zeros((n, steps), dtype=np.int64)
        now = best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            labels[:, t] = now
            if t:
                now = np.where(t < lengths, came[np.arange(n), t, now], now)
        return labels

    def label_odds(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Forward-backward: each element's label probabilities, zeros past a
        sequence's end."""
        return self._odds(scores, lengths)[0]

    def _odds(self, scores: np.ndarray, lengths: np.ndarray, count_moves: bool = False) -> tuple:
        """Label probabilities and the expected number of each transition."""
        n, steps, k = scores.shape
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        move = np.exp(self.transitions - self.transitions.max())
        forward, backward = np.empty_like(local), np.ones_like(local)
        now = local[:, 0] * np.exp(self.first - self.first.max())
        forward[:, 0] = now / now.sum(axis=1, keepdims=True)
        for t in range(1, steps):
            now = (forward[:, t - 1] @ move) * local[:, t]
            forward[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            now = (backward[:, t + 1] * local[:, t + 1]) @ move.T
            inside = (t + 1 < lengths)[:, None]
            backward[:, t] = np.where(inside, now / now.sum(axis=1, keepdims=True), 1)
        odds = forward * backward
        odds /= odds.sum(axis=2, keepdims=True)
        odds[np.arange(steps) >= lengths[:, None]] = 0
        moves = np.zeros((k, k))
        for t in range(1, steps if count_moves else 1):
            pair = forward[:, t - 1, :, None] * move * (local[:, t] * backward[:, t])[:, None, :]
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            moves += pair[t < lengths].sum(axis=0)
        return odds, moves


def fit_chain_field(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    n_labels: int,
    passes: int = 150,
    rate: float = 0.1,
    decay: float = 1e-3,
) -> ChainField:
    """Maximum-likelihood weights of labelled sequences, by Adam's method.

    ``features`` is sequences x positions x features and ``labels`` sequences x
    positions; values past a sequence's end are ignored.  ``decay`` pulls all
    weights towards zero.
    """
    n, steps, _ = features.shape
    inside = np.arange(steps) < lengths[:, None]
    rows = features[inside]
    truth = np.zeros((n, steps, n_labels))
    truth[inside, labels[inside]] = 1
    pairs = inside[:, 1:]
    seen = np.zeros((n_labels, n_labels))
    np.add.at(seen, (labels[:, :-1][pairs], labels[:, 1:][pairs]), 1)

    weights = [np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)), np.zeros(n_labels)]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, passes + 1):
        field = ChainField(*weights)
        scores = np.zeros((n, steps, n_labels))
        scores[inside] = field.emissions(rows)
        odds, moves = field._odds(scores, lengths, count_moves=True)
        error = (truth - odds)[inside]
        slope = np.zeros_like(weights[0])
        for label in range(n_labels):
            slope[:, label] = np.bincount(
                rows.ravel(), np.repeat(error[:, label], rows.shape[1]), minlength=n_features
            )
        slopes = [slope, seen - moves, (truth - odds)[:, 0].sum(axis=0)]
        for w, m, s, g in zip(weights, mean, square, slopes):
            g = g / n - decay * w
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ChainField(*weights)


def in_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated sequences as rows of the longest one's length, filled with 0."""
    wide = np.zeros((len(lengths), int(lengths.max(initial=1)), *values.shape[1:]), dtype=values.dtype)
    wide[np.arange(wide.shape[1]) < lengths[:, None]] = values
    return wide
