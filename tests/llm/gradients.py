"""Finite-difference gradient checking for neural networks."""

import numpy as np
import pytest


def assert_gradients_match(weights, gradients, loss_fn):
    """Compare gradients with central differences. Weights must be float64 and re-read by `loss_fn` on each call."""
    rng, eps = np.random.default_rng(0), 1e-6
    assert gradients.keys() == weights.keys()
    for name, weight in weights.items():
        direction = rng.standard_normal(weight.shape)
        weight += eps * direction
        loss_plus = loss_fn()
        weight -= 2 * eps * direction
        loss_minus = loss_fn()
        weight += eps * direction
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / (2 * eps), rel=1e-4
        ), name
