"""Per-frame statistics, vectorised over Arrow batches and computed without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionsift.functions import signals
from motionsift.functions.matrices import to_arrow_array, to_lists, to_matrix
from motionsift.functions.sql import to_ddl
from motionsift.schema import CHANNELS

FRAME_KEY = ("recording_id", "first_sample")
_FRAMES_PER_BATCH = 512


def map_frames(
    frames: DataFrame,
    channels: Sequence[str],
    compute: Callable[[np.ndarray], Mapping[str, pa.Array]],
    output_types: Mapping[str, str],
    rows_per_frame: int = 1,
) -> DataFrame:
    """Apply ``compute`` to arrays of shape (frames, channels, samples) and add the frame key to each output row."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FRAMES_PER_BATCH):
                chunk = batch.slice(start, _FRAMES_PER_BATCH)
                keys = {
                    name: np.repeat(chunk[name].to_numpy(), rows_per_frame)
                    for name in FRAME_KEY
                }
                columns = compute(
                    np.stack([to_matrix(chunk[name]) for name in channels], axis=1)
                )
                yield pa.record_batch(
                    keys | {name: columns[name] for name in output_types}
                )

    schema = to_ddl(dict.fromkeys(FRAME_KEY, "bigint") | dict(output_types))
    return frames.select(*FRAME_KEY, *channels).mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class FrameStatistics:
    """A family of statistics computed for each part (channel or sensor) of a frame."""

    part_column: str
    parts: tuple[str, ...]
    types: Mapping[str, str]
    compute: Callable[[np.ndarray], Mapping[str, np.ndarray]]

    def of(self, frames: DataFrame) -> DataFrame:
        """Compute the statistics, returning one row per frame and part. Undefined statistics are null."""

        def compute_columns(values: np.ndarray) -> dict[str, pa.Array]:
            columns = {self.part_column: pa.array(self.parts * len(values))}
            for name, result in self.compute(values).items():
                column = to_arrow_array(result.reshape(-1, *result.shape[2:]))
                columns[name] = (
                    column.cast(pa.int32()) if self.types[name] == "int" else column
                )
            return columns

        return map_frames(
            frames,
            CHANNELS,
            compute_columns,
            {self.part_column: "string", **self.types},
            len(self.parts),
        )


def _compute_time_statistics(values: np.ndarray) -> dict[str, np.ndarray]:
    magnitudes = [signals.length(values[:, :3]), signals.length(values[:, 3:])]
    return signals.summary(np.concatenate([values, *magnitudes], axis=1))


def _compute_axis_relations(values: np.ndarray) -> dict[str, np.ndarray]:
    sensors = values.reshape(len(values), 2, 3, -1)
    correlations = signals.axis_correlations(sensors)
    means = sensors.mean(axis=-1)
    return {
        "magnitude_area": signals.signal_magnitude_area(sensors),
        **{
            f"corr_{pair}": correlations[..., index]
            for index, pair in enumerate(("xy", "xz", "yz"))
        },
        **{
            f"angle_{name}": signals.angle_between(means, axis)
            for name, axis in zip("xyz", np.eye(3))
        },
    }


def _compute_autoregression(values: np.ndarray) -> dict[str, np.ndarray]:
    coefficients, noise_variance = signals.fit_autoregression(values)
    coefficient_columns = {
        f"ar{lag + 1}": coefficients[..., lag] for lag in range(signals.AR_ORDER)
    }
    return coefficient_columns | {"noise_variance": noise_variance}


def _compute_spectrum_statistics(values: np.ndarray) -> dict[str, np.ndarray]:
    return signals.spectral_shape_features(signals.magnitude_spectrum(values))


def _compute_band_energy(values: np.ndarray) -> dict[str, np.ndarray]:
    magnitudes = signals.magnitude_spectrum(values)
    return {
        "band_energy": signals.band_energy(magnitudes),
        "total_energy": np.square(magnitudes).mean(axis=-1),
    }


def _double_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


TIME_STATISTICS = FrameStatistics(
    "channel",
    (*CHANNELS, "acc_mag", "gyro_mag"),
    _double_fields(
        "mean_value", "min_value", "max_value", "std", "mad", "iqr", "energy", "entropy"
    ),
    _compute_time_statistics,
)
AXIS_RELATIONS = FrameStatistics(
    "sensor",
    ("acc", "gyro"),
    _double_fields(
        "magnitude_area",
        "corr_xy",
        "corr_xz",
        "corr_yz",
        "angle_x",
        "angle_y",
        "angle_z",
    ),
    _compute_axis_relations,
)
AUTOREGRESSION = FrameStatistics(
    "channel",
    CHANNELS,
    _double_fields("ar1", "ar2", "ar3", "ar4", "noise_variance"),
    _compute_autoregression,
)
SPECTRUM_STATISTICS = FrameStatistics(
    "channel",
    CHANNELS,
    {"peak_bin": "int"} | _double_fields("mean_frequency", "skewness", "kurtosis"),
    _compute_spectrum_statistics,
)
BAND_ENERGY = FrameStatistics(
    "channel",
    CHANNELS,
    {"band_energy": "array<double>", "total_energy": "double"},
    _compute_band_energy,
)

_MODEL_FAMILIES = (TIME_STATISTICS, AXIS_RELATIONS, AUTOREGRESSION, SPECTRUM_STATISTICS)
FRAME_FEATURES = tuple(
    f"{part}_{name}"
    for family in _MODEL_FAMILIES
    for name in family.types
    for part in family.parts
)


def extract_frame_features(frames: DataFrame) -> DataFrame:
    """Convert frames to readings with ``features`` in ``FRAME_FEATURES`` order, filling undefined values with 0."""

    def compute_features(values: np.ndarray) -> dict[str, pa.Array]:
        results = [(family, family.compute(values)) for family in _MODEL_FAMILIES]
        matrix = np.hstack(
            [result[name] for family, result in results for name in family.types]
        )
        return {"features": to_lists(np.nan_to_num(matrix))}

    return map_frames(frames, CHANNELS, compute_features, {"features": "array<double>"})
