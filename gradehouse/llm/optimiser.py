"""Adam optimiser for training the small NumPy models."""

from collections.abc import Callable, Sequence

import numpy as np

_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


def minimise(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place using Adam, with a learning rate that decays linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - _ADAM_BETA2**step) ** 0.5
            / (1 - _ADAM_BETA1**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _ADAM_BETA1) * (gradient - m)
            v += (1 - _ADAM_BETA2) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
