"""A quantile regression neural network with one hidden layer and weights stored in a flat vector."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 256


class Examples(NamedTuple):
    """Training data with one row per example; ``targets`` has one column per network output."""

    features: np.ndarray
    targets: np.ndarray
    importance: np.ndarray


@dataclass(frozen=True)
class QuantileNet:
    """Network architecture, with one output per quantile in ``levels``."""

    inputs: int
    hidden: int
    levels: tuple[float, ...]

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the hidden and output weight matrices; the last row of each is the bias."""
        w_hidden, w_out = np.split(weights, [(self.inputs + 1) * self.hidden])
        return w_hidden.reshape(-1, self.hidden), w_out.reshape(-1, len(self.levels))

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialise the hidden layer randomly and the output layer to zero."""
        w_hidden = np.random.default_rng(seed).normal(
            0, self.inputs**-0.5, (self.inputs + 1) * self.hidden
        )
        return np.concatenate(
            [w_hidden, np.zeros((self.hidden + 1) * len(self.levels))]
        )

    def _forward(
        self, weights: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        w_hidden, w_out = self._layers(weights)
        activations = np.maximum(features @ w_hidden[:-1] + w_hidden[-1], 0)
        return activations, activations @ w_out[:-1] + w_out[-1]

    def predict(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Predict the quantiles for each row of ``features``."""
        return self._forward(weights, features)[1]

    def gradient(self, weights: np.ndarray, examples: Examples) -> np.ndarray:
        """Return the gradient of the mean pinball loss, using ``examples.importance`` as sample weights."""
        features, targets, sample_weights = examples
        activations, outputs = self._forward(weights, features)
        grad_out = ((outputs > targets) - np.array(self.levels)) * (
            sample_weights / sample_weights.sum()
        )[:, None]
        grad_hidden = grad_out @ self._layers(weights)[1][:-1].T * (activations > 0)
        grads = [
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_out,
            grad_out.sum(axis=0),
        ]
        return np.concatenate([grad.ravel() for grad in grads])

    def descend(
        self, weights: np.ndarray, examples: Examples, lr: float, steps: int, seed: int
    ) -> np.ndarray:
        """Return the weights after ``steps`` mini-batches of Adam (Kingma and Ba, 2015), reshuffling each epoch."""
        rng = np.random.default_rng(seed)
        num_examples = len(examples.features)
        order = np.concatenate(
            [
                rng.permutation(num_examples)
                for _ in range(0, steps * _BATCH_SIZE, num_examples)
            ]
        )
        moment1, moment2 = 0.0, 0.0
        for step, batch_indices in enumerate(
            order[: steps * _BATCH_SIZE].reshape(steps, _BATCH_SIZE), start=1
        ):
            grad = self.gradient(
                weights, Examples(*[array[batch_indices] for array in examples])
            )
            moment1 = 0.9 * moment1 + 0.1 * grad
            moment2 = 0.99 * moment2 + 0.01 * grad**2
            weights = weights - lr * moment1 / (1 - 0.9**step) / (
                np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
            )
        return weights
