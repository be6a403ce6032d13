"""Plans that run the streaming jobs over the stored topics until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionsift.functions.sql import quoted
from motionsift.jobs import live
from motionsift.jobs.training import LabelledDataset, fit_binary_forest
from motionsift.operators.classifiers import MULTICLASS_FOREST_SETTINGS, TrainingSet
from motionsift.operators.features import assemble_features
from motionsift.plans.inputs import (
    WIDE_MODEL,
    load_deployed_forest,
    load_narrow_readings,
    requires_training_rows,
    load_usable_wide,
    wide_schema,
)
from motionsift.schema import NARROW_FEATURES, NARROW_LABELS
from motionsift.sources.model_store import save_model
from motionsift.sources.storage import new_temp_path
from motionsift.sources.tables import stream_table
from motionsift.streaming import monitors, routing, timelines
from motionsift.streaming.drift import FeatureDrift
from motionsift.streaming.sample_windows import WindowPredictions


def _read_narrow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "accel_messages")


def _read_wide_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "wide_messages")


@requires_training_rows(
    message_id="bigint", activity="int", probability="array<double>", prediction="int"
)
def saved_model_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the binary (moving/still) forest, then score the narrow topic using only the saved model."""
    work_dir = new_temp_path(spark, "narrow-scoring")
    dataset = LabelledDataset.store(
        load_narrow_readings(spark, data_dir), "accel_windows", NARROW_LABELS
    )
    save_model(spark, fit_binary_forest(dataset), f"{work_dir}/model")
    return live.score_narrow_stream(
        _read_narrow_stream(spark, data_dir), f"{work_dir}/model", work_dir
    ).result()


@requires_training_rows(
    message_id="bigint",
    activity="double",
    probability="array<double>",
    prediction="int",
)
def wide_stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the six-class forest, then score the wide topic using only the saved model."""
    work_dir = new_temp_path(spark, "wide-scoring")
    schema = wide_schema(spark, data_dir)
    training_set = TrainingSet.of(
        load_usable_wide(spark, data_dir, "wide_train"), schema.features, "row_id"
    )
    save_model(
        spark, training_set.fit_forest(MULTICLASS_FOREST_SETTINGS), f"{work_dir}/model"
    )
    return live.score_wide_stream(
        _read_wide_stream(spark, data_dir), schema, f"{work_dir}/model", work_dir
    ).result()


def wide_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wide topic into a table of 564 named columns and return it with the features in one column."""
    schema = wide_schema(spark, data_dir)
    wide_df = live.ingest_wide_stream(
        _read_wide_stream(spark, data_dir), schema, new_temp_path(spark, "wide")
    ).result()
    return assemble_features(wide_df, schema.features).selectExpr(
        "message_id",
        "features",
        f"{quoted(schema.subject)} AS subject",
        f"{quoted(schema.label)} AS activity",
        f"{quoted(schema.label_text)} AS activity_name",
    )


def wide_stream_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift on the wide topic: missing or non-numeric fields and unexpected keys."""
    audit = monitors.FieldAudit(
        spark, new_temp_path(spark, "audit"), wide_schema(spark, data_dir).names
    )
    return audit.catch_up(_read_wide_stream(spark, data_dir))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine narrow messages that would fail a scoring job and return them with their rejection reasons."""
    rejected_df = routing.Quarantine(
        spark, new_temp_path(spark, "quarantine")
    ).catch_up(_read_narrow_stream(spark, data_dir))
    return rejected_df.select(
        "message_id", "arrived_at", "reason", "first_bad_feature", "payload_bytes"
    )


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the narrow topic by day, deduplicating resent readings."""
    archived_df = routing.Archive(spark, new_temp_path(spark, "archive")).catch_up(
        _read_narrow_stream(spark, data_dir)
    )
    return archived_df.selectExpr(
        "message_id",
        "subject_id",
        "arrival_day",
        *NARROW_FEATURES,
        "activity",
        "tstamp",
    )


def stream_activity_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted movement per subject and minute."""
    table = monitors.ActivityPerMinute(
        spark, new_temp_path(spark, "minutes"), load_deployed_forest(spark, data_dir)
    )
    return table.catch_up(_read_narrow_stream(spark, data_dir))


def stream_sliding_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed forest's accuracy over a one-hour window that slides every 15 minutes."""
    table = monitors.SlidingAccuracy(
        spark, new_temp_path(spark, "accuracy"), load_deployed_forest(spark, data_dir)
    )
    return table.catch_up(_read_narrow_stream(spark, data_dir))


def stream_current_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest predicted activity for each subject."""
    table = monitors.CurrentActivity(
        spark, new_temp_path(spark, "current"), load_deployed_forest(spark, data_dir)
    )
    return table.catch_up(_read_narrow_stream(spark, data_dir))


def stream_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily message delay percentiles and active subjects to help choose a late-data threshold."""
    return monitors.DelayPercentiles(spark, new_temp_path(spark, "delays")).catch_up(
        _read_narrow_stream(spark, data_dir)
    )


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift in the stream against the labelled windows."""
    table = FeatureDrift(
        spark, new_temp_path(spark, "drift"), load_narrow_readings(spark, data_dir)
    )
    return table.catch_up(_read_narrow_stream(spark, data_dir))


def stream_smoothed_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth streaming predictions with a trailing 10-second moving average per subject."""
    table = timelines.SmoothedPredictions(
        spark, new_temp_path(spark, "smoothed"), load_deployed_forest(spark, data_dir)
    )
    return table.catch_up(_read_narrow_stream(spark, data_dir))


def stream_activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subject's predictions into contiguous moving or still bouts."""
    table = timelines.ActivityBouts(
        spark, new_temp_path(spark, "bouts"), load_deployed_forest(spark, data_dir)
    )
    return table.catch_up(_read_narrow_stream(spark, data_dir))


def stream_pair_narrow_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each wide prediction agrees with the same subject's time-aligned narrow predictions."""
    table = timelines.ClassifierAgreement(
        spark,
        new_temp_path(spark, "agreement"),
        load_deployed_forest(spark, data_dir),
        load_deployed_forest(spark, data_dir, WIDE_MODEL),
        wide_schema(spark, data_dir),
    )
    return table.catch_up(
        _read_narrow_stream(spark, data_dir), _read_wide_stream(spark, data_dir)
    )


def stream_samples_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a stream of raw samples into 12-sample windows and score each window once it is complete."""
    table = WindowPredictions(
        spark, new_temp_path(spark, "windows"), load_deployed_forest(spark, data_dir)
    )
    return table.catch_up(stream_table(spark, data_dir, "sensor_samples", spread=False))
