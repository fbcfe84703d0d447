"""Gradient descent for small models fitted on a sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def optimise_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update `weights` in place with Adam (Kingma and Ba, 2015), decaying `rate` towards zero."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = rate * bias_correction * min(1.0, 2 * (1 - (step - 1) / steps))
        for param, grad, m, v in zip(
            weights, compute_gradients(), first_moments, second_moments, strict=True
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
