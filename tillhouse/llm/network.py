"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.learning import optimise_with_adam, sigmoid

HIDDEN_UNITS = 32
STEPS = 1500
BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
# Every n-th example of each class is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 4, 81)


class MlpClassifier:
    """A binary classifier fitted on construction. Training is deterministic given the same
    examples in the same order. With no training examples, it predicts 0.5."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        self.centre = np.zeros(num_features)
        self.spread = 1.0
        self.first = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
        self.first_bias = np.zeros(HIDDEN_UNITS)
        self.second = np.zeros(HIDDEN_UNITS)
        self.second_bias = np.zeros(1)
        self.temperature = 1.0
        if not len(labels):
            return
        # Use one scale for all features to avoid amplifying noise in those with low variance.
        self.centre = features.mean(axis=0)
        self.spread = features.std(axis=0).mean() + 1e-3
        calibration_mask = np.zeros(len(labels), bool)
        for label in (0, 1):
            class_indices = np.flatnonzero(labels == label)
            calibration_mask[
                class_indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
            ] = True
        self._fit(features[~calibration_mask], labels[~calibration_mask], rng)
        if calibration_mask.any():
            self.temperature = fit_temperature(
                self.logits(features[calibration_mask]), labels[calibration_mask]
            )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row of features."""
        return self._layers(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of features."""
        return sigmoid(self.logits(features) / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ self.first + self.first_bias, 0)
        return inputs, hidden, hidden @ self.second + self.second_bias

    def _fit(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            inputs, hidden, logits = self._layers(features[batch_indices])
            errors = (sigmoid(logits) - labels[batch_indices]) / BATCH_SIZE
            hidden_errors = np.outer(errors, self.second) * (hidden > 0)
            return [
                inputs.T @ hidden_errors + WEIGHT_DECAY * self.first,
                hidden_errors.sum(axis=0),
                hidden.T @ errors + WEIGHT_DECAY * self.second,
                errors.sum(keepdims=True),
            ]

        parameters = [self.first, self.first_bias, self.second, self.second_bias]
        optimise_with_adam(parameters, compute_gradients, STEPS, LEARNING_RATE)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled logits.

    Labels use add-one smoothing, or a perfectly accurate network would become overconfident.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            np.argmin((np.logaddexp(0, scaled) - targets * scaled).sum(axis=1))
        ]
    )
