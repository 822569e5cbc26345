"""The non-negative risk estimator for positive-unlabelled (PU) learning (Kiryo et al., 2017).

Given the class prior (the fraction of unlabelled rows that are positive), the risk on negatives can be estimated
without negative labels: it is the loss of classifying all unlabelled rows as negative, minus the prior times the
loss of classifying the positives as negative. Overfitting can push this estimate below zero, so it is clamped at
zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ridelens.llm.arrays import sigmoid

_INITIAL_DAMPING = 1e-3
_MAX_STEP_HALVINGS = 30


@dataclass(frozen=True)
class Loss:
    """A linear model's loss at given coefficients, its gradient and a positive semidefinite Hessian approximation."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    @staticmethod
    def sums(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the row count and the summed sigmoid loss, gradient and curvature of classifying rows as negative.

        The result is a flat vector so that partial sums can be added together.
        """
        probabilities = sigmoid(features @ coefficients)
        derivatives = probabilities * (1 - probabilities)
        curvature = (features.T * derivatives) @ features
        return np.concatenate(
            [
                [len(features), probabilities.sum()],
                derivatives @ features,
                curvature.ravel(),
            ]
        )

    @classmethod
    def mean(cls, sums: np.ndarray, width: int) -> Loss:
        """Compute the mean loss from the :meth:`sums` of rows with ``width`` features."""
        means = sums / sums[0]
        return cls(
            means[1], means[2 : 2 + width], means[2 + width :].reshape(width, width)
        )

    @classmethod
    def of(cls, features: np.ndarray, coefficients: np.ndarray) -> Loss:
        """Compute the mean sigmoid loss of classifying these rows as negative."""
        return cls.mean(cls.sums(features, coefficients), len(coefficients))


@dataclass(frozen=True)
class NonNegativeRisk:
    """The non-negative PU risk of a linear model.

    ``unlabelled`` maps coefficients to the :class:`Loss` of classifying the unlabelled rows as negative.
    """

    positives: np.ndarray
    unlabelled: Callable[[np.ndarray], Loss]
    prior: float
    ridge: float

    def parts(self, coefficients: np.ndarray) -> tuple[Loss, Loss]:
        """Return the risk on positives, with the ridge penalty, and an unbiased estimate of the risk on negatives."""
        labelled_loss = Loss.of(self.positives, coefficients)
        unlabelled_loss = self.unlabelled(coefficients)
        positive_risk = Loss(
            self.prior * (1 - labelled_loss.value)
            + self.ridge * coefficients @ coefficients / 2,
            self.ridge * coefficients - self.prior * labelled_loss.gradient,
            self.ridge * np.eye(len(coefficients)),
        )
        negative_risk_value = unlabelled_loss.value - self.prior * labelled_loss.value
        return positive_risk, Loss(
            negative_risk_value,
            unlabelled_loss.gradient - self.prior * labelled_loss.gradient,
            unlabelled_loss.curvature,
        )

    def minimise(
        self, coefficients: np.ndarray, max_steps: int, tolerance: float
    ) -> np.ndarray:
        """Take damped Newton steps from ``coefficients`` until the predicted risk reduction is below ``tolerance``.

        Each step evaluates ``unlabelled`` once and is accepted only if it lowers the risk.
        """
        risks = self.parts(coefficients)
        damping = _INITIAL_DAMPING
        for _ in range(max_steps):
            step, predicted_reduction = _newton_step(*risks, damping)
            if predicted_reduction < tolerance:
                break
            trial_risks = self.parts(coefficients + step)
            if total_risk(*trial_risks) < total_risk(*risks):
                coefficients = coefficients + step
                risks = trial_risks
                damping = damping / 3
            else:
                damping *= 10
        return coefficients


def total_risk(positive_risk: Loss, negative_risk: Loss) -> float:
    """Sum the two risk terms, clamping the risk on negatives at zero."""
    return positive_risk.value + max(negative_risk.value, 0.0)


def estimate_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray, delta: float = 0.1
) -> float:
    """Estimate the fraction of positives among the unlabelled rows from two histograms in ascending score order.

    Above a high enough score all rows are positive, so the ratio of the unlabelled tail fraction to the positive
    tail fraction equals the prior. Best bin estimation (Garg et al., 2021) selects the threshold that minimises
    an upper confidence bound on that ratio, which holds with probability ``1 - delta``.
    """
    histograms = (positive_counts, unlabelled_counts)
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = sum(
        np.sqrt(np.log(4 / delta) / (2 * counts.sum())) for counts in histograms
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1.0))


def _newton_step(
    positive_risk: Loss, negative_risk: Loss, damping: float
) -> tuple[np.ndarray, float]:
    """Return the step that minimises a quadratic model of the risk, and its first-order predicted reduction.

    The risk on negatives gets weight 1 if it stays above zero, 0 if it stays below, and otherwise the
    weight that brings it to zero.
    """
    curvature = (
        positive_risk.curvature
        + negative_risk.curvature
        + damping * np.eye(len(positive_risk.gradient))
    )
    base_step, correction = -np.linalg.solve(
        curvature, np.column_stack([positive_risk.gradient, negative_risk.gradient])
    ).T
    residual = negative_risk.value + negative_risk.gradient @ base_step
    max_reduction = -negative_risk.gradient @ correction
    step = (
        base_step
        + (
            1.0
            if residual >= max_reduction
            else 0.0 if residual <= 0 else residual / max_reduction
        )
        * correction
    )
    linearised_risk = positive_risk.gradient @ step + max(
        negative_risk.value + negative_risk.gradient @ step, 0.0
    )
    return step, max(negative_risk.value, 0.0) - linearised_risk
