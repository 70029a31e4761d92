"""A linear-chain conditional random field with two labels, for short sequences.

Sequences lie one after another in flat arrays, with their lengths beside. All
of them advance together, one position a step, so a step is one array operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Chain:
    """Weights: a row of ``emit`` for each feature, ``step[i, j]`` from label i to j."""

    emit: np.ndarray
    step: np.ndarray


def _steps(lengths: np.ndarray):
    """For each position, the flat places of the sequences that reach it, longest first."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    reach = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    return [starts[:n] + t for t, n in enumerate(reach)]


def _log_sum(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(values[..., 0], values[..., 1])


def marginals(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place, and the expected number of each label pair."""
    places = _steps(lengths)
    ahead, back = scores.copy(), np.zeros_like(scores)
    for before, now in zip(places, places[1:], strict=False):
        ahead[now] += _log_sum((ahead[before[:len(now)], :, None] + step).swapaxes(1, 2))
    pairs = np.zeros((2, 2))
    for before, now in zip(places[-2::-1], places[:0:-1], strict=True):
        before = before[:len(now)]
        joint = step + (scores[now] + back[now])[:, None, :]
        back[before] = _log_sum(joint)
        joint = joint + ahead[before][:, :, None]
        pairs += np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None]).sum(axis=0)
    both = ahead + back
    return np.exp(both - _log_sum(both)[:, None]), pairs


def best_labels(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The most probable label sequences (Viterbi)."""
    places = _steps(lengths)
    best, origin = scores.copy(), np.zeros(scores.shape, dtype=np.int8)
    for before, now in zip(places, places[1:], strict=False):
        ways = best[before[:len(now)], :, None] + step
        origin[now], best[now] = ways.argmax(axis=1), best[now] + ways.max(axis=1)
    labels = best.argmax(axis=1)
    for before, now in zip(places[-2::-1], places[:0:-1], strict=True):
        labels[before[:len(now)]] = origin[now, labels[now]]
    return labels


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, turns: int = 150,
        rate: float = 0.1, penalty: float = 1e-3) -> Chain:
    """Weights that maximise the penalised likelihood of labelled sequences, by Adam."""
    count = max(1, len(labels))
    truth = np.eye(2)[labels]
    follows = np.ones(len(labels), bool)
    follows[np.cumsum(lengths)[:-1]] = False
    follows[:1] = False
    at = np.flatnonzero(follows)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    weights = [np.zeros((features.shape[1], 2)), np.zeros((2, 2))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for turn in range(1, turns + 1):
        likely, pairs = marginals(features @ weights[0], lengths, weights[1])
        slopes = [features.T @ (truth - likely) / count - penalty * weights[0],
                  (seen - pairs) / count - penalty * weights[1]]
        for w, g, m, s in zip(weights, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += rate * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.99**turn)) + 1e-8)
    return Chain(*weights)
