"""Batch scoring, evaluation and explainability plans for the deployed random forests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motionsift.jobs.scoring import DailyPredictions
from motionsift.operators import explain
from motionsift.operators.features import filter_scorable
from motionsift.operators.forests import compare_forests
from motionsift.plans.inputs import (
    NARROW_MODEL,
    NEWER_NARROW_MODEL,
    WIDE_MODEL,
    load_deployed_forest,
    load_narrow_readings,
    load_usable_narrow,
    load_usable_wide,
    load_wide_readings,
)
from motionsift.schema import NARROW_FEATURES
from motionsift.sources.storage import new_temp_path, write_table


def deployed_model_batch_score(
    spark: SparkSession, data_dir: str, name: str = NARROW_MODEL
) -> DataFrame:
    """Score all stored windows with the deployed narrow forest and write the predictions to a table."""
    readings_df = load_narrow_readings(spark, data_dir, spread=True).select(
        "window_id", "activity", "features"
    )
    scored_df = load_deployed_forest(spark, data_dir, name).score(readings_df)
    return write_table(scored_df, new_temp_path(spark, "predictions"))


def deployed_wide_batch_score(
    spark: SparkSession, data_dir: str, name: str = WIDE_MODEL
) -> DataFrame:
    """Score the wide test set with the deployed wide forest and write the predictions to a table."""
    readings_df = load_wide_readings(spark, data_dir, "wide_test", spread=True).select(
        "row_id", "activity", "features"
    )
    scored_df = load_deployed_forest(spark, data_dir, name).score(readings_df)
    return write_table(scored_df.drop("raw_score"), new_temp_path(spark, "predictions"))


def deployed_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both deployed narrow forests on the labelled windows to decide which one to serve."""
    forests = [
        load_deployed_forest(spark, data_dir, name)
        for name in (NARROW_MODEL, NEWER_NARROW_MODEL)
    ]
    return compare_forests(load_usable_narrow(spark, data_dir, spread=True), forests)


def rescore_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 10),
    last: date = date(2025, 3, 13),
) -> DataFrame:
    """Build a daily prediction table, then backfill the dates from ``first`` to ``last`` with the newer forest."""
    readings_df = load_narrow_readings(spark, data_dir, spread=True)
    table = DailyPredictions(spark, new_temp_path(spark, "predictions"))
    table.score(readings_df, load_deployed_forest(spark, data_dir))
    table.backfill(
        readings_df,
        load_deployed_forest(spark, data_dir, NEWER_NARROW_MODEL),
        first,
        last,
    )
    return table.read()


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the deployed narrow forest's accuracy when each feature is permuted."""
    readings_df = load_usable_narrow(spark, data_dir, spread=True)
    forest = load_deployed_forest(spark, data_dir)
    return explain.compute_permutation_importance(
        readings_df, forest, "window_id", len(NARROW_FEATURES)
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed wide forest's test accuracy by tree count to show how many trees can be dropped."""
    readings_df = load_usable_wide(spark, data_dir, "wide_test", spread=True)
    return explain.compute_accuracy_by_tree_count(
        readings_df, load_deployed_forest(spark, data_dir, WIDE_MODEL)
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction of the deployed narrow forest into a baseline and per-feature contributions."""
    readings_df = filter_scorable(
        load_narrow_readings(spark, data_dir, spread=True)
    ).select("window_id", "features")
    return explain.compute_feature_contributions(
        readings_df, load_deployed_forest(spark, data_dir)
    )
