"""Signal processing functions that run on executors to compute per-frame features.

Each takes an array of shape (frames, channels, samples) and reduces its last axis. Undefined
results, such as the correlation of a stuck sensor, are returned as NaN.
"""

from __future__ import annotations

import numpy as np

from motionsift.schema import SAMPLES_PER_SECOND

AR_ORDER = 4
TOLERANCE = 1e-9

# Frequency bands as (first bin, last bin): eight of width 8, four of width 16, two of width 24.
FREQUENCY_BANDS = tuple(
    (last - width + 1, last)
    for width in (8, 16, 24)
    for last in range(width, 65, width)
)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...t,...t->...", left, right)


def _subtract_mean(values: np.ndarray) -> np.ndarray:
    """Center values on their mean. The result is exactly zero for a constant signal."""
    shifted = values - values[..., :1]
    return shifted - shifted.mean(axis=-1, keepdims=True)


def _quantile(sorted_values: np.ndarray, q: float) -> np.ndarray:
    lower_index, fraction = divmod((sorted_values.shape[-1] - 1) * q, 1)
    low = sorted_values[..., int(lower_index)]
    high = sorted_values[..., int(lower_index) + 1]
    return low + (high - low) * fraction


def length(axes: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each sample as a single-channel signal."""
    return np.linalg.norm(axes, axis=1, keepdims=True)


def summary(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute per-frame summary statistics: location, dispersion, energy and energy entropy."""
    sorted_values = np.sort(values)
    abs_deviations = np.sort(
        np.abs(sorted_values - _quantile(sorted_values, 0.5)[..., None])
    )
    centered = _subtract_mean(values)
    squares = np.square(values)
    total_energy = squares.sum(axis=-1, keepdims=True)
    energy_fractions = squares / np.where(total_energy == 0, 1, total_energy)
    return {
        "mean_value": values.mean(axis=-1),
        "min_value": sorted_values[..., 0],
        "max_value": sorted_values[..., -1],
        "std": np.sqrt(_dot(centered, centered) / (values.shape[-1] - 1)),
        "mad": _quantile(abs_deviations, 0.5),
        "iqr": _quantile(sorted_values, 0.75) - _quantile(sorted_values, 0.25),
        "energy": total_energy[..., 0] / values.shape[-1],
        "entropy": np.abs(
            _dot(
                energy_fractions,
                np.log(np.where(energy_fractions > 0, energy_fractions, 1)),
            )
        ),
    }


def signal_magnitude_area(axes: np.ndarray) -> np.ndarray:
    """Sum absolute values across axes and average over samples, returning one value per frame."""
    return np.abs(axes).sum(axis=-2).mean(axis=-1)


def axis_correlations(axes: np.ndarray) -> np.ndarray:
    """Compute Pearson correlations for the axis pairs (x, y), (x, z) and (y, z)."""
    centered = _subtract_mean(axes)
    normalized = _safe_divide(
        centered, np.linalg.norm(centered, axis=-1, keepdims=True)
    )
    return np.clip(
        _dot(normalized[..., [0, 0, 1], :], normalized[..., [1, 2, 2], :]), -1, 1
    )


def angle_between(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the angle in radians between 3D vectors, or NaN if either norm is near zero."""
    radians = np.arctan2(
        np.linalg.norm(np.cross(left, right), axis=-1), _dot(left, right)
    )
    min_norm = np.minimum(np.linalg.norm(left, axis=-1), np.linalg.norm(right, axis=-1))
    return np.where(min_norm < TOLERANCE, np.nan, radians)


def fit_autoregression(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Yule-Walker coefficients (last axis of size ``AR_ORDER``) and the residual variance."""
    centered = _subtract_mean(values)
    n_samples = values.shape[-1]
    by_lag = [
        _dot(centered[..., : n_samples - lag], centered[..., lag:]) / n_samples
        for lag in range(AR_ORDER + 1)
    ]
    autocovariance = np.stack(by_lag, axis=-1)
    is_constant = autocovariance[..., 0] == 0
    lags = np.arange(AR_ORDER)
    toeplitz = autocovariance[..., np.abs(lags[:, None] - lags)]
    toeplitz[is_constant] = np.eye(AR_ORDER)
    coefficients = np.linalg.solve(toeplitz, autocovariance[..., 1:, None])[..., 0]
    coefficients[is_constant] = np.nan
    return coefficients, autocovariance[..., 0] - _dot(
        coefficients, autocovariance[..., 1:]
    )


def magnitude_spectrum(values: np.ndarray) -> np.ndarray:
    """Return FFT magnitudes without normalization or a window function, excluding the DC bin."""
    return np.abs(np.fft.rfft(_subtract_mean(values))[..., 1:])


def spectral_shape_features(magnitudes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the peak bin, the spectral centroid, and the skewness and excess kurtosis of the magnitudes."""
    n_bins = magnitudes.shape[-1]
    frequencies_hz = np.arange(1, n_bins + 1) * SAMPLES_PER_SECOND / (2 * n_bins)
    max_magnitude = magnitudes.max(axis=-1)
    peak_bin = 1 + np.argmax(
        magnitudes >= max_magnitude[..., None] - TOLERANCE, axis=-1
    )
    centered = _subtract_mean(magnitudes)
    squares = np.square(centered)
    variance = np.where(
        np.ptp(magnitudes, axis=-1) <= TOLERANCE, np.nan, squares.mean(axis=-1)
    )
    return {
        "peak_bin": np.where(max_magnitude == 0, np.nan, peak_bin),
        "mean_frequency": _safe_divide(
            magnitudes @ frequencies_hz, magnitudes.sum(axis=-1)
        ),
        "skewness": _dot(squares, centered) / n_bins / variance**1.5,
        "kurtosis": _dot(squares, squares) / n_bins / variance**2 - 3,
    }


def band_energy(magnitudes: np.ndarray) -> np.ndarray:
    """Return the mean squared magnitude in each of ``FREQUENCY_BANDS``, stacked on a new last axis."""
    squares = np.square(magnitudes)
    return np.stack(
        [
            squares[..., first - 1 : last].mean(axis=-1)
            for first, last in FREQUENCY_BANDS
        ],
        axis=-1,
    )
