"""Plans that inspect the labelled tables and prepare them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionsift.operators import features
from motionsift.operators.split import with_holdout
from motionsift.operators.uploads import get_latest_header
from motionsift.plans.inputs import (
    load_narrow_readings,
    load_wide_readings,
    wide_schema,
)
from motionsift.schema import NARROW_FEATURES, NARROW_LABELS, WIDE_FEATURES, WIDE_LABELS
from motionsift.sources.storage import new_temp_path, write_partition_tables
from motionsift.sources.tables import read_table


def dataset_count_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three labelled windows and the table's row count."""
    windows = read_table(spark, data_dir, "accel_windows").select(
        "window_id", *NARROW_FEATURES, "activity"
    )
    return features.count_and_preview(windows, "window_id")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled windows to training (85%) and test (15%) tables, and return each row's assignment."""
    flagged = with_holdout(read_table(spark, data_dir, "accel_windows"), "window_id")
    splits = flagged.selectExpr(
        "* EXCEPT (in_holdout)", "if(in_holdout, 'test', 'train') AS side"
    )
    return write_partition_tables(splits, new_temp_path(spark, "split"), "side").select(
        "window_id", "activity", "side"
    )


def assemble_feature_vectors(
    spark: SparkSession, data_dir: str, on_invalid: features.OnInvalid = "skip"
) -> DataFrame:
    """Assemble a feature vector for each scorable window and log the number of windows skipped.

    With ``on_invalid="error"``, the first invalid window fails the job instead.
    """
    readings = load_narrow_readings(spark, data_dir)
    features.count_skipped(readings, "accel_windows")
    return features.filter_scorable(readings, on_invalid).select(
        "window_id", "features", "activity"
    )


def select_features_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide test rows with the features listed in the latest upload's header, in header order."""
    header = get_latest_header(read_table(spark, data_dir, "wide_uploads"))
    feature_indices = features.match_feature_indices(
        header, wide_schema(spark, data_dir).features
    )
    readings = features.assemble_features(
        read_table(spark, data_dir, "wide_test"),
        [WIDE_FEATURES[index] for index in feature_indices],
    )
    return readings.select("row_id", "features", "activity")


def training_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each labelled table's class balance and any invalid labels or features that would break training."""
    return features.compute_label_distribution(
        {
            "accel_windows": (load_narrow_readings(spark, data_dir), NARROW_LABELS),
            "wide_train": (
                load_wide_readings(spark, data_dir, "wide_train"),
                WIDE_LABELS,
            ),
            "wide_test": (
                load_wide_readings(spark, data_dir, "wide_test"),
                WIDE_LABELS,
            ),
        }
    )
