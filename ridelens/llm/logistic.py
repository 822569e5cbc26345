"""Logistic regression on an in-memory feature matrix."""

from __future__ import annotations

import numpy as np

from ridelens.llm.arrays import sigmoid

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-9


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit coefficients by Newton's method, minimizing weighted log loss plus ``ridge / 2`` times their squared norm."""

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + ridge * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + ridge * coefficients
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(gradient)), gradient)
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
    return coefficients
