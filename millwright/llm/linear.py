"""Small numpy pieces shared by the trained text scorers."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i; empty segments give 0."""
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[bounds])


def calibration(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and intercept that turn raw logits into probabilities, by Newton's method with a weak prior."""
    x = np.column_stack([logits, np.ones(len(logits))])
    w = np.ones(len(logits)) if weights is None else weights
    beta, prior = np.array([1.0, 0.0]), np.diag([0.1, 0.01])
    for _ in range(30):
        p = sigmoid(x @ beta)
        gradient = x.T @ (w * (p - labels)) + prior @ (beta - [1.0, 0.0])
        beta = beta - np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + prior, gradient)
    return (float(beta[0]), float(beta[1])) if np.isfinite(beta).all() and beta[0] > 0 else (1.0, 0.0)
