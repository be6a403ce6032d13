"""Plans that evaluate models from their logged scores."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.operators import metrics, roc
from motionsift.operators.bootstrap import bootstrap_accuracy_interval
from motionsift.operators.calibration import recalibrate
from motionsift.operators.sequences import decode_activities
from motionsift.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.extract_binary_scores(_read_score_log(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each binary classifier."""
    return roc.compute_roc_auc(_read_binary_scores(spark, data_dir), ["model_name"])


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each binary classifier's ROC AUC with about 1,000 bins, for logs with mostly distinct scores."""
    return roc.compute_binned_roc_auc(
        _read_binary_scores(spark, data_dir), "model_name"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary classifier's ROC and precision-recall curves, with one point per distinct score."""
    return roc.threshold_curve(_read_binary_scores(spark, data_dir), ["model_name"])


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each binary classifier's F1-maximizing threshold and average precision."""
    return roc.find_best_threshold(_read_binary_scores(spark, data_dir), ["model_name"])


def subject_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary classifier's accuracy and ROC AUC per subject, ranked worst first."""
    return roc.compute_subject_metrics(_read_binary_scores(spark, data_dir))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy alongside the majority-class baseline."""
    return metrics.accuracy_by_model(_read_score_log(spark, data_dir))


def accuracy_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each model's accuracy with a subject-level bootstrap."""
    return bootstrap_accuracy_interval(_read_score_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of true and predicted activities."""
    return metrics.confusion_matrix(_read_score_log(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each model and activity."""
    return metrics.compute_per_class_metrics(_read_score_log(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted confidence with its observed accuracy, per confidence bin."""
    return metrics.calibration_bins(_read_score_log(spark, data_dir))


def daily_model_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily accuracy and losses to monitor performance degradation."""
    return metrics.compute_daily_losses(_read_score_log(spark, data_dir))


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error rates of models that scored the same readings, using McNemar's test."""
    return metrics.compute_mcnemar_tests(_read_score_log(spark, data_dir))


def confident_errors_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most confident misclassifications per model and true activity, for manual review."""
    return metrics.find_top_confident_errors(_read_score_log(spark, data_dir))


def score_recalibration(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recalibrate all binary scores with a monotonic mapping fitted on labelled scores before ``train_cutoff``."""
    return recalibrate(
        _read_score_log(spark, data_dir), F.col("recorded_at") < train_cutoff
    )


def activity_sequence_decode(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Six-activity predictions corrected to each wearer's likeliest sequence, by transitions in earlier labels."""
    return decode_activities(
        _read_score_log(spark, data_dir), F.col("recorded_at") < train_cutoff
    )
