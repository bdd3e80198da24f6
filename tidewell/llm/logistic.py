"""Turning a classifier's margins into probabilities."""

from __future__ import annotations

import numpy as np


def curve(margin: np.ndarray, slope: float, offset: float) -> np.ndarray:
    """Logistic curve from 0 to 1."""
    return 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))


def fit_curve(margin: np.ndarray, label: np.ndarray, weight: np.ndarray | float = 1.0, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the curve from margins to 0/1 labels, by Newton's method.

    The slope is positive, so that a larger margin never lowers the score.
    """
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = curve(margin, a, b)
        gap, spread = weight * (p - label), weight * p * (1 - p)
        gradient = np.array([gap @ margin + 1e-2 * (a - 1), gap.sum()])
        cross = spread @ margin
        hessian = np.array([[spread @ margin**2 + 1e-2, cross], [cross, spread.sum() + 1e-6]])
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        a, b = a - step[0], b - step[1]
    return max(float(a), 1e-3), float(b)
