"""Curves that turn a raw score into the probability of a label."""

from __future__ import annotations

import numpy as np


def fit_curve(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[float, ...]:
    """Logistic weights of the features and a constant, with targets drawn in from 0 and 1 by the label counts."""
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    counted = np.ones(len(labels)) if weights is None else weights
    scale = np.append(features.std(axis=0) + 1e-12, 1.0)
    design = np.column_stack([features, np.ones(len(features))]) / scale
    ridge = 1e-3 * np.eye(len(scale))
    found = np.zeros(len(scale))
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        curvature = design.T @ (design * (counted * p * (1 - p))[:, None]) + ridge
        found += np.clip(np.linalg.solve(curvature, design.T @ (counted * (target - p)) - ridge @ found), -5, 5)
    return tuple((found / scale).tolist())
