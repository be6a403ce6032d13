"""The Adam optimizer (Kingma and Ba, ICLR 2015), used to train the small networks in this package."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimize(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    lr: float,
) -> None:
    """Update ``params`` in place for ``n_steps`` using ``grad_fn``, with linear learning rate decay towards zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = (
            lr
            * (1 - (step - 1) / n_steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for param, grad, exp_avg, exp_avg_sq in zip(
            params, grad_fn(), first_moments, second_moments, strict=True
        ):
            exp_avg += (1 - _MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-7)
