"""Logistic regression on a bounded sample, fitted on the driver."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 25, counts: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton's method; ``target`` may hold probabilities, and row i stands for ``counts[i]`` rows.

    Without rows, every weight is 0.
    """
    counts = np.ones(len(features)) if counts is None else counts
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    weights = np.zeros(x.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-3
    for _ in range(steps if len(x) else 0):
        p = sigmoid(x @ weights)
        slope = x.T @ (counts * (p - target)) + penalty * weights
        curve = (x * (counts * (p * (1 - p) + 1e-9))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])
