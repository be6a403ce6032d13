"""Experiments that fit multiple models to select features, hyperparameters or a retraining schedule.

All expect valid readings. Independent fits run in parallel, because a single fit leaves the cluster
idle between tree levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import date
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.expressions import array_literal, to_utc_date
from motionsift.operators.classifiers import (
    BINARY_FOREST_SETTINGS,
    MULTICLASS_FOREST_SETTINGS,
    Classifier,
    ForestSettings,
    NoTrainingRows,
    TrainingSet,
)
from motionsift.operators.columns import (
    create_dataframe_from_columns,
    stack,
    union_with_source_name,
    with_literal_column,
)
from motionsift.operators.features import select_features
from motionsift.operators.linear import LinearClassifier
from motionsift.operators.metrics import accuracy
from motionsift.operators.roc import compute_roc_auc, with_score
from motionsift.operators.split import split, with_folds
from motionsift.sources.model_store import with_flat_trees
from motionsift.sources.storage import cached, materialize, new_temp_path

PARALLEL_FITS = 4
SETTINGS_GRID = tuple(
    ForestSettings(n_trees, depth) for n_trees in (20, 90) for depth in (5, 9, 13)
)

Item = TypeVar("Item")
Result = TypeVar("Result")


class ModelSelectionResult(NamedTuple):
    """An experiment's results and its selected model, which is None if no model could be fitted."""

    results: DataFrame
    model: Classifier | None


def _run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def cross_validate_by_subject(
    readings: DataFrame,
    feature_names: Sequence[str],
    key: str,
    n_folds: int = 5,
    settings: ForestSettings = BINARY_FOREST_SETTINGS,
) -> DataFrame:
    """Compute out-of-fold scores for a binary forest using k-fold cross-validation grouped by subject.

    Returns each row's key, subject, label, ``fold_no`` and ``probability_1``, plus its fold's ROC AUC as ``fold_auc``.
    """
    subject_readings = readings.where("subject_id IS NOT NULL")
    folds_df = with_folds(subject_readings, "subject_id", n_folds, settings.seed)

    def score_fold(dataset: TrainingSet, fold_no: int) -> DataFrame:
        holdout_df = dataset.rows.where(F.col("fold_no") == fold_no)
        try:
            training_set = dataset.where(F.col("fold_no") != fold_no)
        except NoTrainingRows:
            # Holding out the only subject leaves no training data.
            return holdout_df.drop("features").withColumn("score", F.lit(0.5))
        return with_score(training_set.fit_forest(settings).score(holdout_df)).drop(
            "raw_score", "probability", "prediction"
        )

    with TrainingSet.of(
        folds_df, feature_names, key, "subject_id", "fold_no"
    ).held() as dataset:
        fold_scores = _run_in_parallel(
            readings.sparkSession, partial(score_fold, dataset), range(n_folds)
        )
        scores = materialize(stack(fold_scores), "fold-scores")
    auc_by_fold = {
        row.fold_no: row.roc_auc
        for row in compute_roc_auc(scores, ["fold_no"]).collect()
    }
    auc_array = array_literal(auc_by_fold.get(fold_no) for fold_no in range(n_folds))
    return scores.withColumnRenamed("score", "probability_1").withColumn(
        "fold_auc", F.get(auc_array, "fold_no")
    )


def backtest_daily_retraining(
    readings: DataFrame,
    feature_names: Sequence[str],
    key: str,
    settings: ForestSettings = BINARY_FOREST_SETTINGS,
) -> DataFrame:
    """Score each UTC day with a binary forest fitted on all earlier days, once they contain both classes.

    Appends ``recorded_day``, the model's ``n_train`` and its scores. The readings are first written
    partitioned by day, so each fit and scoring job reads only the partitions it needs. Each day's
    scores are written immediately so that its forest can be released from memory.
    """
    dated_df = readings.where("recorded_at IS NOT NULL").withColumn(
        "recorded_day", to_utc_date("recorded_at")
    )
    dated_df = materialize(dated_df, "days", partition_by="recorded_day")
    test_days, seen_labels = [], set()
    for day, labels in sorted(
        dated_df.groupBy("recorded_day").agg(F.collect_set("activity")).collect()
    ):
        if len(seen_labels) > 1:
            test_days.append(day)
        seen_labels.update(labels)
    if not test_days:
        raise NoTrainingRows("no day follows days that hold both classes")

    spark = readings.sparkSession
    output_path = new_temp_path(spark, "backtest")

    def score_day(day: date) -> None:
        training_set = TrainingSet.of(
            dated_df.where(F.col("recorded_day") < day), feature_names, key
        )
        scored_df = (
            training_set.fit_forest(settings)
            .score(dated_df.where(F.col("recorded_day") == day))
            .drop("recorded_day")
        )
        with_literal_column(
            scored_df, "n_train", training_set.n_rows, "bigint"
        ).write.parquet(f"{output_path}/recorded_day={day}")

    _run_in_parallel(spark, score_day, reversed(test_days))
    return spark.read.parquet(output_path)


def _fit_and_evaluate(
    training_set: TrainingSet, validation_df: DataFrame, settings: ForestSettings
) -> tuple[int, Classifier]:
    model = training_set.fit_forest(settings)
    return model.score(validation_df).where("prediction = activity").count(), model


def run_grid_search(
    readings: DataFrame,
    feature_names: Sequence[str],
    key: str,
    grid: Sequence[ForestSettings] = SETTINGS_GRID,
) -> ModelSelectionResult:
    """Fit a forest for each entry in ``grid`` and count its correct predictions on a shared holdout set.

    Selects the model with the most correct predictions, breaking ties by fewest trees, then lowest depth.
    """
    spark = readings.sparkSession
    trials = [(0, None)] * len(grid)
    with ExitStack() as cache_stack:
        # Unpersist the full table once both splits are cached, to free memory for training.
        with cached(readings.select(key, "features", "activity")) as df:
            train_df, holdout_df = split(df, key)
            # Every scoring task rebuilds the forest, so the task count must not grow with the table.
            validation_df = cache_stack.enter_context(
                cached(holdout_df.coalesce(spark.sparkContext.defaultParallelism))
            )
            n_usable = df.count()
            n_validation = validation_df.count()
            if n_usable > n_validation:
                training_set = cache_stack.enter_context(
                    TrainingSet.of(train_df, feature_names, key).held()
                )
                training_set.rows.count()
        if n_usable > n_validation:
            trials = _run_in_parallel(
                spark, partial(_fit_and_evaluate, training_set, validation_df), grid
            )

    correct_counts, models = zip(*trials)
    best_index = min(
        range(len(grid)),
        key=lambda i: (-correct_counts[i], grid[i].n_trees, grid[i].max_depth),
    )
    results = create_dataframe_from_columns(
        spark,
        "n_trees int, max_depth int, n_usable bigint, n_validation bigint, n_correct bigint, accuracy double,"
        " is_best boolean",
        [settings.n_trees for settings in grid],
        [settings.max_depth for settings in grid],
        [n_usable] * len(grid),
        [n_validation] * len(grid),
        correct_counts,
        [
            n_correct / n_validation if n_validation else None
            for n_correct in correct_counts
        ],
        [i == best_index for i in range(len(grid))],
    )
    return ModelSelectionResult(results, models[best_index])


def _argsort_by_importance(importances: np.ndarray) -> np.ndarray:
    """Return feature indices by descending importance, breaking ties by lowest index."""
    return np.argsort(-importances, kind="stable")


def rank_features(
    readings: DataFrame,
    feature_names: Sequence[str],
    key: str,
    settings: ForestSettings = MULTICLASS_FOREST_SETTINGS,
) -> DataFrame:
    """Fit a forest and rank features by Gini importance. All importances are 0 for empty input."""
    try:
        importances = (
            TrainingSet.of(readings, feature_names, key)
            .fit_forest(settings)
            .importances()
        )
    except NoTrainingRows:
        importances = np.zeros(len(feature_names))
    return create_dataframe_from_columns(
        readings.sparkSession,
        "field_no int, field_name string, importance double, importance_rank int",
        range(1, len(feature_names) + 1),
        feature_names,
        importances,
        1 + np.argsort(_argsort_by_importance(importances)),
    )


def reduce_features(
    training_set: TrainingSet,
    test_df: DataFrame,
    n_selected: int = 50,
    settings: ForestSettings = MULTICLASS_FOREST_SETTINGS,
) -> ModelSelectionResult:
    """Fit a forest, fit another on its top ``n_selected`` features, and score ``test_df`` with both."""
    spark = test_df.sparkSession
    with training_set.held() as cached_training_set:
        full_model = cached_training_set.fit_forest(settings)
        selected_indices = sorted(
            _argsort_by_importance(full_model.importances())[:n_selected].tolist()
        )
        model_factories = (
            lambda: full_model,
            partial(
                cached_training_set.keep_features(selected_indices).fit_forest, settings
            ),
        )
        full_model, reduced_model = _run_in_parallel(
            spark, lambda factory: with_flat_trees(spark, factory()), model_factories
        )
    passthrough_cols = [name for name in test_df.columns if name != "features"]
    full_predictions = full_model.score(
        test_df.withColumn("kept", select_features(selected_indices))
    ).selectExpr(*passthrough_cols, "prediction AS full_prediction", "kept AS features")
    results = reduced_model.score(full_predictions).selectExpr(
        *passthrough_cols, "full_prediction", "prediction AS reduced_prediction"
    )
    return ModelSelectionResult(
        results.withColumn(
            "kept_fields", array_literal((i + 1 for i in selected_indices), "int")
        ),
        reduced_model,
    )


def compare_model_families(
    training_set: TrainingSet,
    test_df: DataFrame,
    settings: ForestSettings = MULTICLASS_FOREST_SETTINGS,
) -> DataFrame:
    """Return predictions and accuracy on ``test_df`` for a forest, a decision tree and a linear model."""

    def fit_and_score(fit: Callable[[], Classifier | LinearClassifier]) -> DataFrame:
        scored_df = materialize(
            fit().score(test_df).drop("raw_score", "probability"), "family"
        )
        return with_literal_column(scored_df, "accuracy", accuracy(scored_df), "double")

    with training_set.held() as cached_training_set, cached(test_df):
        fit_funcs = {
            "forest": partial(cached_training_set.fit_forest, settings),
            "tree": partial(cached_training_set.fit_tree, settings.max_depth),
            "logistic": partial(LinearClassifier.fit, cached_training_set),
        }
        return union_with_source_name(
            dict(
                zip(
                    fit_funcs,
                    _run_in_parallel(
                        test_df.sparkSession, fit_and_score, fit_funcs.values()
                    ),
                )
            ),
            "family",
        )
