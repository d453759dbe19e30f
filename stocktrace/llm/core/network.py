"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    center: np.ndarray
    scale: np.ndarray
    parameters: tuple[np.ndarray, ...]
    """The weights and biases of the hidden layer, followed by those of the output layer."""
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return _forward(self.parameters, (features - self.center) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train the network, holding out every fifth row to calibrate the temperature.

    Labels must be between 0 and 1. With no training rows, the network always predicts 0.5.
    """
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    network = _fit_weights(
        features[~is_holdout].astype(float), labels[~is_holdout], seed
    )
    if not is_holdout.any():
        return network
    logits = network.logits(features[is_holdout])
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on a small, error-free sample.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(parameters: tuple[np.ndarray, ...], inputs: np.ndarray):
    hidden_weights, hidden_biases, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
    return hidden, hidden @ output_weights + output_bias


def _compute_gradients(
    parameters: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
):
    hidden_weights, _, output_weights, _ = parameters
    hidden, logits = _forward(parameters, inputs)
    errors = (_sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_errors + _WEIGHT_DECAY * hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + _WEIGHT_DECAY * output_weights,
        errors.sum(),
    )


def _fit_weights(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.standard_normal((num_features, _HIDDEN_UNITS)) / np.sqrt(
        num_features
    )
    parameters = (
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), parameters)

    center = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    inputs = (features - center) / scale
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _compute_gradients(
            parameters, inputs[batch_indices], labels[batch_indices]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return Network(center, scale, parameters)
