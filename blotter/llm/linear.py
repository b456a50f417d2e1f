"""Logistic models over sets of hashed features, fitted in numpy on samples of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

#: Features are told apart by this many hash values.
FEATURES = 1 << 18


def feature_ids(names: Iterable[str]) -> list[int]:
    """The hash values of feature names."""
    digest = xxhash.xxh32_intdigest
    return [digest(x) & (FEATURES - 1) for x in names]


def sigmoid(x):
    """The logistic function, safe for large numbers."""
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, float)))


class _Rows:
    """Feature ids of many texts, laid end to end."""

    def __init__(self, rows: Sequence[Sequence[int]]):
        self.n = len(rows)
        self.ids = np.concatenate([np.asarray(x, np.int64) for x in rows] or [np.empty(0, np.int64)])
        self.row = np.repeat(np.arange(self.n), [len(x) for x in rows])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.ids], self.n)

    def back(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.ids, values[self.row], size)


def _evidence(with_one: np.ndarray, with_zero: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How far each feature's frequency differs between the classes, as a log ratio drawn to 0 for rare ones."""
    ones, seen = labels.sum(), with_one + with_zero
    ratio = np.log((with_one + 1) / (ones + 2)) - np.log((with_zero + 1) / (len(labels) - ones + 2))
    return ratio * seen / (seen + 10)


def fit(rows: Sequence[Sequence[int]], labels: Sequence[float], swapped: Sequence[tuple[int, Sequence[int]]] = (),
        l2: float = 3.0, swap_penalty: float = 1.0, steps: int = 100, rate: float = 0.05) -> np.ndarray:
    """Weights by feature id, the bias last, for labels between 0 and 1.

    ``swapped`` pairs a row's place with the features of a changed version of its
    text. The squared difference of the two scores, times ``swap_penalty``, is
    added to the loss, so that what was changed carries no weight of its own.
    Features count by their evidence, which keeps common and rare words from
    drowning the telling ones.
    """
    x, y = _Rows(rows), np.asarray(labels, float)
    places = np.array([i for i, _ in swapped], np.int64)
    other = _Rows([ids for _, ids in swapped])
    used, compact = np.unique(np.concatenate([x.ids, other.ids]), return_inverse=True)
    x.ids, other.ids = compact[:len(x.ids)], compact[len(x.ids):]
    size = len(used)
    scale = _evidence(x.back(y, size), x.back(1 - y, size), y)
    w, bias = np.zeros(size), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, steps + 1):
        score = x.dot(scale * w)
        miss = sigmoid(score + bias) - y
        if len(places):
            gap = 2 * swap_penalty * (score[places] - other.dot(scale * w))
            grad = x.back(miss + np.bincount(places, gap, x.n), size) - other.back(gap, size)
        else:
            grad = x.back(miss, size)
        grad = np.append(scale * grad + l2 * w, miss.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad * grad
        step = rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8) * (1 - t / (steps + 1))
        w, bias = w - step[:-1], bias - step[-1]
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[used], weights[-1] = scale * w, bias
    return weights


def score(weights: np.ndarray, ids: Sequence[int]) -> float:
    """A text's score before the logistic function."""
    return float(weights[ids].sum(dtype=float) + weights[-1]) if len(ids) else float(weights[-1])
