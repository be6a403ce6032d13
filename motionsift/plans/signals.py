"""Windowing, signal processing, feature extraction and training plans for raw sensor samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionsift.jobs.ingest import export_wide_rows, export_windows
from motionsift.jobs.scoring import classify_frames
from motionsift.jobs.training import train_from_frames, train_from_samples
from motionsift.operators import frame_features, recordings
from motionsift.operators.columns import with_literal_column
from motionsift.operators.features import assemble_features
from motionsift.operators.gravity import separate_gravity_and_body
from motionsift.operators.samples import frames
from motionsift.plans.inputs import requires_training_rows, wide_schema
from motionsift.sources.storage import materialize, new_temp_path
from motionsift.sources.tables import read_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_samples")


def recording_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, invalid, spiking and stuck samples per recording."""
    return recordings.compute_recording_health(_read_samples(spark, data_dir))


def samples_to_accel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment recordings into labelled 12-sample windows, export them as training CSV and return them."""
    spans_df = read_table(spark, data_dir, "activity_spans")
    return export_windows(
        _read_samples(spark, data_dir), spans_df, new_temp_path(spark, "windows-csv")
    )


def gravity_body_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive gravity, body acceleration and jerk from each sample's acceleration."""
    return separate_gravity_and_body(_read_samples(spark, data_dir))


def frame_time_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central tendency, dispersion, energy and entropy per frame and channel."""
    return frame_features.TIME_STATISTICS.of(frames(_read_samples(spark, data_dir)))


def frame_axis_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal magnitude area, inter-axis correlations and posture angles per frame and sensor."""
    return frame_features.AXIS_RELATIONS.of(frames(_read_samples(spark, data_dir)))


def frame_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four autoregression coefficients per frame and channel."""
    return frame_features.AUTOREGRESSION.of(frames(_read_samples(spark, data_dir)))


def frame_spectrum_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spectral peak, mean frequency, skewness and kurtosis per frame and channel."""
    return frame_features.SPECTRUM_STATISTICS.of(frames(_read_samples(spark, data_dir)))


def frame_band_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy in 14 frequency bands per frame and channel."""
    return frame_features.BAND_ENERGY.of(frames(_read_samples(spark, data_dir)))


def samples_to_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 561 wide features per frame, scaled to [-1, 1] as the deployed forest expects.

    The features are also written to a table as named columns.
    """
    schema = wide_schema(spark, data_dir)
    ranges_df = read_table(spark, data_dir, "wide_recipes").toDF(
        "field_no", "low", "high"
    )
    wide_df = export_wide_rows(
        _read_samples(spark, data_dir),
        schema,
        new_temp_path(spark, "wide-rows"),
        ranges_df,
    )
    return assemble_features(wide_df, schema.features)


@requires_training_rows(
    recording_id="bigint",
    first_sample="bigint",
    activity="int",
    in_holdout="boolean",
    prediction="int",
    holdout_accuracy="double",
)
def samples_to_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a six-class forest from labelled recordings and return its predictions."""
    spans_df = read_table(spark, data_dir, "activity_spans")
    report = train_from_samples(
        _read_samples(spark, data_dir), spans_df, new_temp_path(spark, "model")
    )
    return with_literal_column(
        report.predictions, "holdout_accuracy", report.quality, "double"
    )


@requires_training_rows(
    recording_id="bigint",
    activity="int",
    n_frames="bigint",
    seconds="double",
    mean_confidence="double",
)
def recording_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled recordings, then estimate activity durations for every recording, labelled or not."""
    work_dir = new_temp_path(spark, "recordings")
    features_df = materialize(
        frame_features.extract_frame_features(frames(_read_samples(spark, data_dir))),
        "frames",
    )
    train_from_frames(
        features_df, read_table(spark, data_dir, "activity_spans"), f"{work_dir}/model"
    )
    return recordings.compute_activity_durations(
        classify_frames(features_df, f"{work_dir}/model", f"{work_dir}/predictions")
    )
