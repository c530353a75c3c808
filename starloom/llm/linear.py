"""Logistic regression on a bounded sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass
class Linear:
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    def predict(self, x: np.ndarray) -> np.ndarray:
        return probability(self.logit(x))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Linear:
    """Newton's method with a quadratic penalty on all weights but the bias.

    With one class only, or no rows, the result predicts that class's smoothed share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    theta = np.zeros(x.shape[1] + 1)
    theta[-1] = logit(np.array(share))
    if 0 < y.sum() < len(y):
        rows = np.column_stack([x, np.ones(len(x))])
        ridge = np.full(len(theta), penalty)
        ridge[-1] = 1e-6
        for _ in range(steps):
            p = probability(rows @ theta)
            gradient = rows.T @ (p - y) + ridge * theta
            curve = (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows
            step = np.linalg.solve(curve + np.diag(ridge), gradient)
            theta -= step * min(1.0, 10 / max(1e-9, np.abs(step).max()))
            if np.abs(step).max() < 1e-5:
                break
    return Linear(theta[:-1], float(theta[-1]))
