"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

# Full-batch gradients have no noise to average out, so the second moment can decay quickly.
_MOMENTUM, _SCALE_DECAY = 0.9, 0.95


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, clipping parameters to `lower_bounds`."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        grad = gradient_fn(params)
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * grad
        second_moment = _SCALE_DECAY * second_moment + (1 - _SCALE_DECAY) * grad**2
        scale = np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-8
        update = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * first_moment
            / (1 - _MOMENTUM**step)
            / scale
        )
        params = np.maximum(params - update, lower_bounds)
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
