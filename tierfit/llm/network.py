"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 1200
_BATCH = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.001
_CALIBRATION_DIVISOR = 5
_TEMPERATURE_GRID = np.geomspace(0.25, 16, 241)


@dataclass(frozen=True)
class Network:
    """A binary classifier with scaled inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        hidden = np.maximum(
            (inputs - self.mean) / self.scale @ self.hidden_weights + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def train_network(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int = 32, seed: int = 42
) -> Network:
    """Fit the weights on a stratified 80% split and calibrate the temperature on the held-out 20%."""
    rng = np.random.default_rng(seed)
    held_out = np.zeros(len(labels), bool)
    for label in (0, 1):
        indices = rng.permutation(np.flatnonzero(labels == label))
        held_out[indices[: len(indices) // _CALIBRATION_DIVISOR]] = True
    network = _fit(
        inputs[~held_out].astype(np.float64), labels[~held_out], hidden_units, rng
    )
    return replace(
        network,
        temperature=calibrate_temperature(
            network.logits(inputs[held_out]), labels[held_out]
        ),
    )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss. Returns 1 for empty input.

    Labels are smoothed with the rule of succession, following Platt (1999). Otherwise a small, perfectly
    classified sample would produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()
        ]
    )


def _fit(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int, rng: np.random.Generator
) -> Network:
    """Minimize log loss with Adam, using random mini-batches and linear learning rate decay."""
    n_rows, n_inputs = inputs.shape
    hidden_weights = rng.normal(0, n_inputs**-0.5, (n_inputs, hidden_units))
    weights = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not n_rows:
        return Network(np.zeros(n_inputs), np.ones(n_inputs), *weights)
    # Add the mean standard deviation so that near-constant features are not amplified to the scale of the others.
    mean = inputs.mean(axis=0)
    std = inputs.std(axis=0)
    scale = std + (std.mean() or 1.0)

    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch = rng.integers(0, n_rows, _BATCH)
        gradients = _gradients(weights, (inputs[batch] - mean) / scale, labels[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(mean, scale, *weights)


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    error = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
