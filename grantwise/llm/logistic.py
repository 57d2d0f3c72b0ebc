"""Turning one number into a probability."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """(slope, shift) of the logistic curve of ``y`` (0 or 1) over ``x``; both classes weigh the same.

    Without any ``x`` the curve is one half everywhere.
    """
    if not len(x):
        return 0.0, 0.0
    share = np.clip(np.mean(y), 1e-6, 1 - 1e-6)
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
    spread = np.std(x) or 1.0
    design = np.column_stack([(x - np.mean(x)) / spread, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - penalty * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        move = np.linalg.solve(curve, slope)
        beta = beta + move / max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-8:
            break
    return float(beta[0] / spread), float(beta[1] - beta[0] * np.mean(x) / spread)
