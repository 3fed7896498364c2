"""Sparse logistic models, small enough to fit inside one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float,
            l1: float, l2: float) -> np.ndarray:
    """Adaptive gradient descent; the last weight is the intercept and goes unpenalised."""
    w, total = start.astype(float), np.full(len(start), 1e-12)
    penalised = np.arange(len(w)) < len(w) - 1
    for _ in range(steps):
        g = gradient(w) + l2 * w * penalised
        total += g * g
        step = rate / np.sqrt(total)
        w -= step * g
        w = np.where(penalised, np.sign(w) * np.maximum(np.abs(w) - l1 * step, 0), w)
    return w


def fit_logistic(rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int,
                 steps: int = 150, rate: float = 0.5, l1: float = 0.0, l2: float = 1e-4) -> np.ndarray:
    """Weights of ``size`` features, then the intercept; both classes weigh the same."""
    n, ones = len(labels), labels.sum()
    if not 0 < ones < n:  # a single class says nothing about features
        return np.r_[np.zeros(size), np.log((ones + 1) / (n - ones + 1))]
    weight = np.where(labels == 1, 0.5 / ones, 0.5 / (n - ones))

    def gradient(w: np.ndarray) -> np.ndarray:
        z = np.bincount(rows, w[features] * values, n) + w[-1]
        error = (sigmoid(z) - labels) * weight
        return np.r_[np.bincount(features, error[rows] * values, size), error.sum()]

    return descend(gradient, np.zeros(size + 1), steps, rate, l1, l2)
