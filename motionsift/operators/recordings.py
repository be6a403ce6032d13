"""Per-recording summaries: data quality metrics and activity durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import all_of, finite_or_null
from motionsift.operators.samples import FRAME_STEP, Tiles, has_finite_channels
from motionsift.schema import ACC_CHANNELS, CHANNELS, GYRO_CHANNELS, SAMPLES_PER_SECOND

# Typical full-scale range of a phone accelerometer, in g.
FULL_SCALE = 8


def compute_recording_health(samples: DataFrame) -> DataFrame:
    """Compute data quality metrics per recording, to identify phones that produce few or invalid frames.

    ``n_samples`` counts distinct samples and ``n_copies`` counts duplicate rows. ``n_missing`` counts
    the sample numbers missing between the first and last, across ``n_gaps`` gaps. A sample is
    *unreadable* if any reading is not finite, a *spike* if a finite acceleration reaches full scale,
    and *stuck* if all three axes of a sensor repeat the finite values of the immediately preceding sample.
    """

    def is_stuck(axes: tuple[str, ...]) -> Column:
        return has_finite_channels(axes) & all_of(
            F.col(axis) == F.col("previous")[axis] for axis in axes
        )

    n_samples = F.count("*")
    max_abs_acc = F.greatest(*(finite_or_null(F.abs(axis)) for axis in ACC_CHANNELS))
    quality_metrics = {
        "n_missing": F.try_subtract(F.max("sample_no"), F.min("sample_no"))
        - (n_samples - 1),
        "n_gaps": F.count_if(F.isnull("previous")) - 1,
        "n_unreadable": n_samples - F.count_if(has_finite_channels(CHANNELS)),
        "n_spikes": F.count_if(max_abs_acc >= FULL_SCALE),
        "n_stuck": F.count_if(is_stuck(ACC_CHANNELS) | is_stuck(GYRO_CHANNELS)),
    }
    return (
        Tiles.of(samples, CHANNELS, before=1)
        .samples(CHANNELS)
        .groupBy("recording_id")
        .agg(
            n_samples.alias("n_samples"),
            *(count.alias(name) for name, count in quality_metrics.items()),
        )
        .join(
            samples.groupBy("recording_id").agg(F.count("*").alias("n_rows")),
            "recording_id",
        )
        .selectExpr(
            "recording_id",
            "n_samples",
            "n_rows - n_samples AS n_copies",
            *quality_metrics,
        )
    )


def compute_activity_durations(frame_predictions: DataFrame) -> DataFrame:
    """Compute the duration and mean prediction confidence of each activity in each recording.

    Frames overlap by 50%, so each contributes only the time from its start to the start of the next.
    """
    return frame_predictions.groupBy(
        "recording_id", F.col("prediction").alias("activity")
    ).agg(
        F.count("*").alias("n_frames"),
        (F.count("*") * FRAME_STEP / SAMPLES_PER_SECOND).alias("seconds"),
        F.avg(F.array_max("probability")).alias("mean_confidence"),
    )
