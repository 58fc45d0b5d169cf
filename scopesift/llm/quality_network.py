"""Two-layer neural network calibrated by temperature scaling, trained in memory on a bounded sample."""

from dataclasses import dataclass, replace

import numpy as np

from scopesift.llm.supervision import sigmoid, platt_targets

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 20, 400)


@dataclass(frozen=True)
class TrainingParams:
    hidden_units: int = 32
    steps: int = 1_500
    batch_size: int = 256
    learning_rate: float = 0.01
    sparsity: float = 0.002
    seed: int = 42


@dataclass(frozen=True)
class Network:
    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features)[-1] / self.temperature)


def _train(features: np.ndarray, labels: np.ndarray, params: TrainingParams) -> Network:
    """Minimise cross-entropy with Adam. A group lasso penalty suppresses input features that only fit noise."""
    rng = np.random.default_rng(params.seed)
    n_inputs = features.shape[1]
    n_hidden = params.hidden_units
    weights = [
        rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    ]
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, *weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, params.steps + 1):
        batch_idx = rng.integers(len(labels), size=params.batch_size)
        inputs, hidden, logits = network.layers(features[batch_idx])
        logit_grad = (sigmoid(logits) - labels[batch_idx]) / len(batch_idx)
        hidden_grad = np.outer(logit_grad, network.output_weights) * (hidden > 0)
        norms = np.linalg.norm(network.hidden_weights, axis=1, keepdims=True) + 1e-3
        gradients = (
            inputs.T @ hidden_grad + params.sparsity * network.hidden_weights / norms,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + params.sparsity * network.output_weights,
            logit_grad.sum(),
        )
        step_size = (
            params.learning_rate
            * (1 - step / params.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy against the targets."""
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_network(
    features: np.ndarray, labels: np.ndarray, params: TrainingParams = TrainingParams()
) -> Network:
    """Train the network, then calibrate its temperature on a stratified holdout (every fifth row of each class)."""
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = _train(features[~is_holdout], labels[~is_holdout], params)
    if not is_holdout.any():
        return network
    logits = network.layers(features[is_holdout])[-1]
    return replace(
        network, temperature=fit_temperature(logits, platt_targets(labels)[is_holdout])
    )
