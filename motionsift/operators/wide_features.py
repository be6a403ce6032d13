"""Extract the 561 wide features from raw samples.

The layout follows Anguita et al., "A Public Domain Dataset for Human Activity Recognition Using
Smartphones" (ESANN 2013). Its five signals are body acceleration, gravity, jerk, angular velocity
and angular acceleration:

    1-200    time-domain statistics of the five signals, per axis     5 x 40
    201-265  time-domain statistics of their magnitudes               5 x 13
    266-502  spectra of body acceleration, jerk and angular velocity  3 x 79
    503-554  spectra of the magnitudes of all signals except gravity  4 x 13
    555-561  angles to gravity of four mean vectors and three axes    7
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.functions import signals
from motionsift.functions.expressions import all_finite, all_of
from motionsift.functions.matrices import to_lists, to_matrix
from motionsift.operators.frame_features import map_frames
from motionsift.operators.gravity import GRAVITY_CHANNELS, build_gravity_tiles
from motionsift.operators.profiling import explode_finite_features
from motionsift.operators.samples import FRAME_OVERLAP
from motionsift.schema import CHANNELS, GYRO_CHANNELS, SAMPLES_PER_SECOND, WIDE_FEATURES


def _compute_common_features(signal: np.ndarray) -> list[np.ndarray]:
    stats = signals.summary(signal) | {"area": signals.signal_magnitude_area(signal)}
    order = (
        "mean_value",
        "std",
        "mad",
        "max_value",
        "min_value",
        "area",
        "energy",
        "iqr",
        "entropy",
    )
    return [stats[name] for name in order]


def _compute_time_domain_features(signal: np.ndarray) -> list[np.ndarray]:
    correlations = [signals.axis_correlations(signal)] if signal.shape[1] == 3 else []
    return [
        *_compute_common_features(signal),
        signals.fit_autoregression(signal)[0],
        *correlations,
    ]


def _compute_frequency_domain_features(signal: np.ndarray) -> list[np.ndarray]:
    magnitudes = signals.magnitude_spectrum(signal)
    shape = signals.spectral_shape_features(magnitudes)
    moments = np.stack([shape["skewness"], shape["kurtosis"]], axis=-1)
    band_energies = [signals.band_energy(magnitudes)] if signal.shape[1] == 3 else []
    return [
        *_compute_common_features(magnitudes),
        shape["peak_bin"],
        shape["mean_frequency"],
        moments,
        *band_energies,
    ]


def _compute_features(values: np.ndarray) -> dict[str, pa.Array]:
    acceleration, gyro, gravity = np.split(values, 3, axis=1)
    body_acc = acceleration - gravity
    jerk, angular_acc = (
        SAMPLES_PER_SECOND * np.diff(signal, prepend=signal[..., :1])
        for signal in (body_acc, gyro)
    )
    all_signals = (body_acc, gravity, jerk, gyro, angular_acc)
    motion_signals = (body_acc, jerk, gyro, angular_acc)
    directions = [*(signal.mean(axis=-1) for signal in motion_signals), *np.eye(3)]
    groups = [
        *map(_compute_time_domain_features, all_signals),
        *map(_compute_time_domain_features, map(signals.length, all_signals)),
        *map(_compute_frequency_domain_features, (body_acc, jerk, gyro)),
        *map(_compute_frequency_domain_features, map(signals.length, motion_signals)),
        [
            signals.angle_between(gravity.mean(axis=-1), direction)
            for direction in directions
        ],
    ]
    return {
        "features": to_lists(
            np.hstack(
                [block.reshape(len(values), -1) for group in groups for block in group]
            )
        )
    }


def extract_unscaled_wide_features(samples: DataFrame) -> DataFrame:
    """Extract 561 ``features`` per frame in physical units. Undefined features are NaN."""
    channels = CHANNELS + GRAVITY_CHANNELS
    frames = build_gravity_tiles(samples, CHANNELS, after=FRAME_OVERLAP).frames(
        channels
    )
    complete_frames = frames.where(all_of(map(all_finite, GYRO_CHANNELS)))
    return map_frames(
        complete_frames, channels, _compute_features, {"features": "array<double>"}
    )


def compute_feature_ranges(readings: DataFrame) -> DataFrame:
    """Compute the minimum (``low``) and maximum (``high``) finite value of each feature."""
    return (
        explode_finite_features(readings)
        .groupBy("field_no")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )


def scale_features(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Min-max scale each feature to -1..1. Out-of-range values are clipped, and undefined values become 0."""
    midpoint, half_range = np.full((2, len(WIDE_FEATURES)), np.nan)
    for field_no, low, high in (
        ranges.where("low < high").select("field_no", "low", "high").collect()
    ):
        midpoint[field_no - 1], half_range[field_no - 1] = (
            low / 2 + high / 2,
            high / 2 - low / 2,
        )

    @F.arrow_udf("array<double>")
    def min_max_scale(features: pa.Array) -> pa.Array:
        return to_lists(
            np.clip(np.nan_to_num((to_matrix(features) - midpoint) / half_range), -1, 1)
        )

    return readings.withColumn("features", min_max_scale("features"))
