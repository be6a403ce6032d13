"""Separate raw acceleration into gravity, body motion and jerk.

Gravity is estimated with an exponential moving average (EMA), so each value depends on the previous one.
Because older samples decay at a fixed rate, a tile with a long enough warm-up matches a sequential pass
over the whole recording to within ``MAX_ERROR``, and all tiles can be processed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import finite_or_null
from motionsift.operators.samples import Tiles, has_finite_channels
from motionsift.schema import ACC_CHANNELS, SAMPLES_PER_SECOND

GRAVITY_CHANNELS = ("gravity_x", "gravity_y", "gravity_z")
DECAY_FACTOR = 0.96
MAX_ERROR = 1e-13


def _compute_warmup_length(samples: DataFrame) -> int:
    """Return the number of samples needed for the largest absolute acceleration to decay below ``MAX_ERROR``."""
    magnitudes = (finite_or_null(F.abs(channel)) for channel in ACC_CHANNELS)
    max_magnitude = (
        samples.select(F.max(F.greatest(*magnitudes, F.lit(1.0)))).first()[0] or 1.0
    )
    return 1 + math.ceil(
        (math.log(MAX_ERROR / 2) - math.log(max_magnitude)) / math.log(DECAY_FACTOR)
    )


def _exponential_moving_average(
    values: np.ndarray, reset_mask: np.ndarray
) -> np.ndarray:
    """Compute the EMA along the last axis with decay ``DECAY_FACTOR``, resetting where ``reset_mask`` is true.

    The residual (value minus EMA) is accumulated from decayed first differences, so a stuck sensor gives
    a residual of exactly zero rather than rounding noise. The prefix scan doubles its stride at each step.
    """
    decay = np.where(reset_mask, 0.0, DECAY_FACTOR)
    residual = decay * np.diff(values, prepend=0)
    stride = 1
    while decay.any():
        residual[:, stride:] += decay[stride:] * residual[:, :-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return values - residual


def _compute_tile_gravity(
    offsets: pa.Array, acc_x: pa.Array, acc_y: pa.Array, acc_z: pa.Array
) -> pa.Array:
    """Compute gravity for a batch of tiles with one vectorised EMA over their concatenated samples."""
    bounds = np.r_[0, offsets.value_lengths().to_numpy().cumsum()]
    reset_mask = np.diff(offsets.flatten().to_numpy(), prepend=0) != 1
    reset_mask[bounds[:-1]] = True
    axes = np.array([axis.flatten().to_numpy() for axis in (acc_x, acc_y, acc_z)])
    gravity = [
        pa.ListArray.from_arrays(bounds, axis)
        for axis in _exponential_moving_average(axes, reset_mask)
    ]
    return pa.StructArray.from_arrays(gravity, GRAVITY_CHANNELS)


def build_gravity_tiles(
    samples: DataFrame, channels: Sequence[str] = ACC_CHANNELS, after: int = 0
) -> Tiles:
    """Tile the samples with finite acceleration and add three gravity channels. The estimate resets at gaps."""
    gravity_udf = F.arrow_udf(
        _compute_tile_gravity,
        ", ".join(f"{name} array<double>" for name in GRAVITY_CHANNELS),
    )
    tiles = Tiles.of(
        samples.where(has_finite_channels(ACC_CHANNELS)),
        channels,
        before=_compute_warmup_length(samples),
        after=after,
    )
    gravity_df = tiles.rows.withColumn("gravity", gravity_udf("offsets", *ACC_CHANNELS))
    return Tiles(gravity_df.select(*tiles.rows.columns, "gravity.*"), tiles.size)


def _magnitude(vector: Sequence[Column]) -> Column:
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def separate_gravity_and_body(samples: DataFrame) -> DataFrame:
    """Compute the ``gravity``, ``body`` and ``jerk`` vectors, plus the body and jerk magnitudes.

    The result has one row per sample with finite acceleration.
    """
    axes = list(zip(ACC_CHANNELS, GRAVITY_CHANNELS))
    previous = F.col("previous")
    body = [F.col(acc) - F.col(gravity) for acc, gravity in axes]
    previous_body = [previous[acc] - previous[gravity] for acc, gravity in axes]
    jerk = [
        SAMPLES_PER_SECOND * (curr - prev) for curr, prev in zip(body, previous_body)
    ]
    return (
        build_gravity_tiles(samples)
        .samples(ACC_CHANNELS + GRAVITY_CHANNELS)
        .select(
            "recording_id",
            "sample_no",
            F.array(*GRAVITY_CHANNELS).alias("gravity"),
            F.array(*body).alias("body"),
            F.when(previous.isNotNull(), F.array(*jerk)).alias("jerk"),
            _magnitude(body).alias("body_magnitude"),
            _magnitude(jerk).alias("jerk_magnitude"),
        )
    )
