"""Vectorized beta distribution quantiles, computed by numerical integration of the density.

On the logit scale, every beta density is unimodal, with its mode at ``log(a / b)`` and tails that decay at rates ``a``
and ``b``. A sinh-spaced grid is dense near the mode and still covers the tails, so a fixed number of points works
whether a host has no labels or a billion.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_N_POINTS, _ROWS_AT_ONCE = 512, 512
_MIN_SHAPE = 1e-9


def _compute_quantiles(
    a: np.ndarray, b: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    mode = np.log(a / b)
    approx_std = np.sqrt(1 / a + 1 / b)
    scale = np.minimum(approx_std, 1)
    left, right = (np.arcsinh((8 * approx_std + 20 / rate) / scale) for rate in (a, b))
    step = (left + right) / _N_POINTS
    grid = step * (np.arange(_N_POINTS) + 0.5) - left

    logits = mode + scale * np.sinh(grid)
    log_density = -a * np.logaddexp(0, -logits) - b * np.logaddexp(0, logits)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(grid)
    cumulative_mass = np.cumsum(mass, axis=1)

    target_mass = probabilities * cumulative_mass[:, -1:]
    cell = (cumulative_mass[:, None] < target_mass[:, :, None]).sum(axis=2)
    excess = (
        np.take_along_axis(cumulative_mass, cell, 1) - target_mass
    ) / np.take_along_axis(mass, cell, 1)
    return np.exp(
        -np.logaddexp(0, -mode - scale * np.sinh(step * (cell + 1 - excess) - left))
    )


def beta_quantiles(
    a: np.ndarray, b: np.ndarray, probabilities: Sequence[float]
) -> np.ndarray:
    """Return Beta(a, b) quantiles with shape (distributions, probabilities), accurate to about 0.0005."""
    a, b = (np.maximum(shape, _MIN_SHAPE)[:, None] for shape in (a, b))
    quantiles = np.empty((len(a), len(probabilities)))
    for start in range(0, len(a), _ROWS_AT_ONCE):
        chunk = slice(start, start + _ROWS_AT_ONCE)
        quantiles[chunk] = _compute_quantiles(
            a[chunk], b[chunk], np.array(probabilities)
        )
    return quantiles
