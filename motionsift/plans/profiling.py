"""Plans for profiling and exploratory analysis of the 561 wide features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionsift.operators import geometry, profiling
from motionsift.operators.columns import union_with_source_name
from motionsift.operators.features import filter_scorable
from motionsift.operators.shift import compute_distribution_shift
from motionsift.plans.inputs import load_usable_wide, load_wide_readings, wide_schema
from motionsift.schema import WIDE_FEATURES, WIDE_LABELS
from motionsift.sources.storage import new_temp_path, write_table
from motionsift.sources.tables import read_table

_TABLES = ("wide_train", "wide_test")


def _load_complete_training_rows(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    readings = load_wide_readings(spark, data_dir, "wide_train", spread)
    return filter_scorable(readings.select("row_id", "activity", "features"))


def wide_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, range and dispersion of every feature in both wide tables."""
    feature_names = wide_schema(spark, data_dir).features
    readings = {
        table: load_wide_readings(spark, data_dir, table, spread=True)
        for table in _TABLES
    }
    return union_with_source_name(
        {
            table: profiling.profile_features(readings[table], feature_names)
            for table in _TABLES
        },
        "source_table",
    )


def wide_feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 32 equal-frequency bins for each training feature."""
    return profiling.compute_approx_bin_edges(
        read_table(spark, data_dir, "wide_train"), WIDE_FEATURES
    )


def wide_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual feature separates the activity classes."""
    readings = load_usable_wide(spark, data_dir, "wide_train", spread=True)
    return profiling.compute_class_separation(
        readings, wide_schema(spark, data_dir).features, WIDE_LABELS
    )


def wide_train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift (KS distance) between the training and test tables."""
    train, test = (
        load_wide_readings(spark, data_dir, table, spread=True) for table in _TABLES
    )
    return compute_distribution_shift(
        train, test, wide_schema(spark, data_dir).features
    )


def wide_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant features using a correlation threshold of 0.9."""
    feature_names = wide_schema(spark, data_dir).features
    return geometry.find_correlated_features(
        _load_complete_training_rows(spark, data_dir), feature_names
    )


def wide_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten principal components and write each row's projection onto them to a table."""
    readings = _load_complete_training_rows(spark, data_dir)
    components = geometry.PrincipalComponents.fit(readings, len(WIDE_FEATURES))
    write_table(components.project(readings), new_temp_path(spark, "coordinates"))
    return components.describe(spark)


def wide_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the training rows, starting from the activity centroids, to show which activities overlap."""
    readings = _load_complete_training_rows(spark, data_dir, spread=True)
    return geometry.cluster_from_label_centroids(
        readings, len(WIDE_FEATURES), WIDE_LABELS
    )
