"""Train a classifier, evaluate it on held-out data, and save it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.sql import quoted
from motionsift.operators.classifiers import (
    BINARY_FOREST_SETTINGS,
    MULTICLASS_FOREST_SETTINGS,
    Classifier,
    ForestSettings,
    TrainingSet,
)
from motionsift.operators.columns import with_literal_column
from motionsift.operators.features import RowCount, is_usable, assemble_features
from motionsift.operators.frame_features import (
    FRAME_FEATURES,
    FRAME_KEY,
    extract_frame_features,
)
from motionsift.operators.metrics import accuracy, accuracy_aggregate
from motionsift.operators.roc import (
    compute_accuracy_and_roc_auc,
    compute_roc_auc,
    with_score,
)
from motionsift.operators.samples import FRAME_SIZE, FRAME_STEP, frames
from motionsift.operators.spans import with_span_activity
from motionsift.operators.split import with_holdout
from motionsift.schema import NARROW_FEATURES, NARROW_LABELS, WIDE_LABELS
from motionsift.sources.csv_files import read_csv, read_header
from motionsift.sources.model_store import (
    load_model,
    validate_save_path,
    save_model,
    with_flat_trees,
)
from motionsift.sources.storage import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """A fitted model, its predictions and its evaluation metric, ``quality`` (ROC AUC or accuracy).

    ``quality`` is ``None`` if the metric is undefined on the evaluation set. ``counts`` has the row
    counts for each input, and ``unseen`` holds the readings used for evaluation.
    """

    model: Classifier
    predictions: DataFrame
    quality: float | None
    counts: dict[str, RowCount]
    unseen: DataFrame


@dataclass(frozen=True)
class LabelledDataset:
    """The valid readings from a table, with total, dropped and per-label row counts."""

    rows: DataFrame
    count: RowCount
    label_counts: dict[int, int]

    @classmethod
    def store(
        cls, readings: DataFrame, source: str, labels: Sequence[int]
    ) -> LabelledDataset:
        """Materialize the readings so they are parsed and validated once for both training and evaluation.

        Invalid rows are stored with a null label, so counting only needs to scan that column.
        """
        df = materialize(
            readings.withColumn(
                "activity", F.when(is_usable(labels), F.col("activity"))
            ),
            "examples",
        )
        label_counts = dict(df.groupBy("activity").count().collect())
        row_count = RowCount(sum(label_counts.values()), label_counts.pop(None, 0))
        return cls(
            df.where("activity IS NOT NULL"), row_count.logged(source), label_counts
        )


def read_labelled_csv(
    spark: SparkSession,
    path: str,
    feature_names: Sequence[str],
    label_col: str,
    key_col: str,
) -> DataFrame:
    """Read a CSV table as readings with ``key_col``, ``activity`` and ``features`` columns.

    Non-integer labels become null. If the key column is missing, negative surrogate keys are generated
    from row position, so materialize the result before reusing it.
    """
    df = read_csv(
        spark,
        path,
        {**dict.fromkeys([*feature_names, label_col], "double"), key_col: "bigint"},
    )
    key_matches = [
        quoted(name) for name in df.columns if name.lower() == key_col.lower()
    ]
    raw_label = F.col(quoted(label_col))
    return assemble_features(df, feature_names).select(
        (
            F.col(key_matches[0])
            if key_matches
            else -1 - F.monotonically_increasing_id()
        ).alias(key_col),
        F.when(raw_label % 1 == 0, raw_label).try_cast("int").alias("activity"),
        "features",
    )


def read_history_csv(spark: SparkSession, path: str) -> LabelledDataset:
    """Read labelled examples from a CSV with ``ax1`` to ``ax12`` and ``activity``, keyed by ``window_id``."""
    return LabelledDataset.store(
        read_labelled_csv(spark, path, NARROW_FEATURES, "activity", "window_id"),
        path,
        NARROW_LABELS,
    )


def fit_binary_forest(
    history: LabelledDataset, settings: ForestSettings = BINARY_FOREST_SETTINGS
) -> Classifier:
    """Fit the same forest as ``fit_and_evaluate_binary``, for callers that do not need the evaluation."""
    split_df = with_holdout(history.rows, "window_id", seed=settings.seed)
    return TrainingSet.of(
        split_df.where("NOT in_holdout"), NARROW_FEATURES, "window_id"
    ).fit_forest(settings)


def fit_and_evaluate_binary(
    history: LabelledDataset, settings: ForestSettings = BINARY_FOREST_SETTINGS
) -> TrainingReport:
    """Fit the binary (moving/still) forest on 85% of the examples and compute ROC AUC on the rest.

    The predictions include both training and holdout rows, distinguished by ``in_holdout``.
    """
    split_df = with_holdout(history.rows, "window_id", seed=settings.seed)
    model = fit_binary_forest(history, settings)
    predictions = model.score(split_df)
    metrics = compute_roc_auc(
        with_score(predictions.where("in_holdout")), n_rows=F.lit(True)
    ).first()
    logger.info("holdout ROC area: %s", metrics.roc_auc)
    counts = {"history": history.count, "holdout": RowCount(metrics.n_rows or 0, 0)}
    return TrainingReport(
        model, predictions, metrics.roc_auc, counts, split_df.where("in_holdout")
    )


def show_holdout(report: TrainingReport, n_rows: int) -> DataFrame:
    """Print and return the first holdout predictions of ``fit_and_evaluate_binary`` with the full holdout ROC AUC."""
    first_rows = report.unseen.orderBy("window_id").limit(n_rows)
    scored = report.model.score(
        first_rows.withColumn("inputs", F.col("features"))
    ).selectExpr(
        "window_id",
        "inputs AS features",
        "activity",
        "raw_score",
        "probability",
        "prediction",
        f"{report.counts['history'].n_usable}L AS n_usable",
        f"{report.counts['holdout'].n_usable}L AS n_holdout",
    )
    preview = with_literal_column(scored, "roc_auc", report.quality, "double")
    preview.show(n_rows, truncate=False)
    print(f"Holdout ROC area: {report.quality}")
    return preview


def train_binary(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    overwrite: bool = False,
    settings: ForestSettings = BINARY_FOREST_SETTINGS,
) -> TrainingReport:
    """Train, evaluate and save a binary model from a CSV with ``ax1`` to ``ax12`` and ``activity``."""
    validate_save_path(spark, model_path, overwrite)
    report = fit_and_evaluate_binary(read_history_csv(spark, csv_path), settings)
    show_holdout(report, 1)
    save_model(spark, report.model, model_path, overwrite)
    return report


def train_multiclass(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    header_path: str,
    model_path: str,
    label_col: str = "Activity",
    overwrite: bool = False,
    settings: ForestSettings = MULTICLASS_FOREST_SETTINGS,
    labels: Sequence[int] = WIDE_LABELS,
) -> TrainingReport:
    """Fit the six-activity forest on the training CSV, save it, and compute its accuracy on the test CSV.

    Feature names and order come from the header of ``header_path``, a CSV with only feature columns.
    Rows whose ``label_col`` value is not in ``labels`` are counted and dropped.
    """
    validate_save_path(spark, model_path, overwrite)
    feature_names = read_header(spark, header_path)
    if label_col.lower() in map(str.lower, feature_names):
        raise ValueError(
            f"{header_path} lists the label {label_col!r} among the features"
        )
    train, test = (
        LabelledDataset.store(
            read_labelled_csv(spark, path, feature_names, label_col, "row_id"),
            path,
            labels,
        )
        for path in (train_path, test_path)
    )
    model = TrainingSet.of(
        train.rows, feature_names, "row_id", label_counts=train.label_counts
    ).fit_forest(settings)
    save_model(spark, model, model_path, overwrite)
    model = with_flat_trees(spark, model, model_path)
    predictions = materialize(model.score(test.rows), "predictions")
    counts = {"train": train.count, "test": test.count}
    report = TrainingReport(
        model, predictions, accuracy(predictions), counts, test.rows
    )
    logger.info("test accuracy: %s", report.quality)
    return report


def evaluate_saved_model(
    spark: SparkSession, model_path: str, csv_path: str, label_col: str = "activity"
) -> DataFrame:
    """Evaluate a saved model on a labelled CSV, returning ``n_rows``, ``accuracy`` and, if binary, ``roc_auc``."""
    classifier = load_model(spark, model_path)
    labels = range(classifier.model.numClasses)
    readings = read_labelled_csv(
        spark, csv_path, classifier.feature_names, label_col, "row_id"
    )
    predictions = classifier.score(
        LabelledDataset.store(readings, csv_path, labels).rows
    )
    if len(labels) == 2:
        return compute_accuracy_and_roc_auc(with_score(predictions), [])
    return predictions.select(F.count("*").alias("n_rows"), accuracy_aggregate())


def train_from_samples(
    samples: DataFrame,
    spans: DataFrame,
    model_path: str,
    overwrite: bool = False,
    settings: ForestSettings = MULTICLASS_FOREST_SETTINGS,
) -> TrainingReport:
    """Train a six-activity forest on the annotated frames of raw recordings, and save it."""
    return train_from_frames(
        extract_frame_features(frames(samples)), spans, model_path, overwrite, settings
    )


def train_from_frames(
    readings: DataFrame,
    spans: DataFrame,
    model_path: str,
    overwrite: bool = False,
    settings: ForestSettings = MULTICLASS_FOREST_SETTINGS,
) -> TrainingReport:
    """Train a six-activity forest on frames with precomputed features, and save it.

    Whole recordings are held out to avoid data leakage, because adjacent frames overlap by 50%.
    """
    spark = readings.sparkSession
    validate_save_path(spark, model_path, overwrite)
    labelled = LabelledDataset.store(
        with_span_activity(readings, spans, FRAME_SIZE, FRAME_STEP),
        "frames",
        WIDE_LABELS,
    )
    split_df = with_holdout(labelled.rows, "recording_id", seed=settings.seed)
    model = TrainingSet.of(
        split_df.where("NOT in_holdout"), FRAME_FEATURES, *FRAME_KEY
    ).fit_forest(settings)
    predictions = model.score(split_df)
    holdout_acc = accuracy(predictions.where("in_holdout"))
    report = TrainingReport(
        model,
        predictions,
        holdout_acc,
        {"frames": labelled.count},
        split_df.where("in_holdout"),
    )
    logger.info("holdout accuracy: %s", report.quality)
    save_model(spark, model, model_path, overwrite)
    return report
