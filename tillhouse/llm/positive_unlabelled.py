"""A linear classifier trained by positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled examples are a mixture with a known fraction of positives, the class prior. The negative
risk can therefore be estimated as the loss of classifying all unlabelled examples as negative,
minus the prior times the loss of classifying the positives as negative. Overfitting the positives
drives this estimate below zero, which is impossible for a true loss, so training then switches to
gradient ascent on the estimate until it is non-negative again.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np

from tillhouse.llm.learning import optimise_with_adam, sigmoid

STEPS = 300
LEARNING_RATE = 0.4
# L1 and L2 regularisation strengths, in units of misclassified positives.
L1_PENALTY = 0.05
L2_PENALTY = 0.003


class UnlabelledExamples(Protocol):
    """Training interface for unlabelled examples, whether local or distributed."""

    count: int

    def score_sums(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Return the sum of the scores, followed by its bias gradient and weight gradients."""


class SparseExamples(NamedTuple):
    """A sparse matrix of ``count`` examples in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each example with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def column_sums(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the column sums, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_features
        )

    def score_sums(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Return the sum of the scores, followed by its bias gradient and weight gradients."""
        scores = sigmoid(self.times(weights) + bias)
        grads = scores * (1 - scores)
        return np.append(
            [scores.sum(), grads.sum()], self.column_sums(grads, len(weights))
        )


def fit_linear(
    positives: SparseExamples,
    unlabelled: UnlabelledExamples,
    num_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias that minimise the non-negative sigmoid risk.

    If either set is empty, the model predicts the prior for every example.
    """
    if not 0 < prior < 1:
        raise ValueError(f"The prior must lie between 0 and 1, not at {prior}")
    weights = np.zeros(num_features)
    bias = np.array([np.log(prior / (1 - prior))])
    if not positives.count or not unlabelled.count:
        return weights, float(bias[0])
    positive_weight = prior / positives.count

    def compute_gradients() -> list[np.ndarray]:
        np.maximum(weights, 0, out=weights)
        positive_scores = sigmoid(positives.times(weights) + bias)
        unlabelled_means = unlabelled.score_sums(weights, bias) / unlabelled.count
        positive_grads = positive_weight * positive_scores * (1 - positive_scores)
        unlabelled_grads = unlabelled_means[1:]
        negative_risk = unlabelled_means[0] - prior * positive_scores.mean()
        if negative_risk >= 0:
            # Positives contribute twice: to the positive risk and to the negative risk correction.
            positive_grads *= -2
        else:
            unlabelled_grads *= -1
        weight_grads = (
            positives.column_sums(positive_grads, num_features)
            + unlabelled_grads[1:]
            + positive_weight * (L1_PENALTY + 2 * L2_PENALTY * weights)
        )
        # Mask gradients of weights clamped at 0, or a common benign feature would damp all others.
        can_update = (weights > 0) | (weight_grads < 0)
        return [weight_grads * can_update, positive_grads.sum() + unlabelled_grads[0]]

    optimise_with_adam(
        [weights, bias], compute_gradients, STEPS, LEARNING_RATE, damping=1.0
    )
    return np.maximum(weights, 0), float(bias[0])
