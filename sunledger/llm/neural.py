"""Shared utilities for the small neural networks in this package."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize weights that preserve the input variance (LeCun normal), using the last axis as the fan-in."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis, keepdims=True)
    return logits


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - self.SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self.steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (
                gradient * gradient - second_moment
            )
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
