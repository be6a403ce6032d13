"""Ranking metrics for binary classifiers: ROC AUC, curves and decision thresholds.

The functions take *scores*: rows with a finite ``score``, an ``activity`` of 0 or 1 and non-null
grouping columns. Rows are pre-aggregated by distinct score, so large numbers of ties add no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import all_finite, array_literal, sum_if, sums
from motionsift.operators.metrics import is_correct
from motionsift.operators.ordering import (
    with_range_bucket,
    with_running_totals,
    sum_preceding_rows,
    with_bin_index,
)
from motionsift.sources.storage import materialize

_CLASS_COUNTS = ("n_positive", "n_negative")


def extract_binary_scores(predictions: DataFrame) -> DataFrame:
    """Filter to rows labelled 0 or 1 with two finite probabilities, and append the second as ``score``."""
    binary_df = predictions.where("activity IN (0, 1) AND size(probability) = 2")
    return with_score(binary_df.where(all_finite("probability")))


def with_score(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("score", F.get("probability", 1))


def _count_classes(
    scores: DataFrame, group_cols: Sequence[str], **extra_conditions: Column
) -> DataFrame:
    conditions = {
        "n_positive": F.col("activity") == 1,
        "n_negative": F.col("activity") == 0,
        **extra_conditions,
    }
    return scores.groupBy(*group_cols).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def _n_pairs() -> Column:
    """Return the number of positive-negative pairs, as a double because it can exceed 2 ** 63."""
    return F.col("n_positive").cast("double") * F.col("n_negative")


def _with_tie_credit(counts: DataFrame) -> DataFrame:
    """Initialize ``n_wins`` for each ROC step, counting every pair within the step as a tie worth 0.5."""
    return counts.withColumn("n_wins", _n_pairs() / 2)


def _merge_steps(
    steps: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's ROC steps, ordered by ``order_col``, into one row and accumulate ``n_wins``.

    ``n_wins`` is the Mann-Whitney U statistic: the number of positive-negative pairs in which the
    positive scores higher, with ties counted as 0.5. Each step contributes its own ``n_wins`` plus
    its positives times the negatives of all preceding steps.
    """
    n_wins = F.col("n_wins") + F.col("n_positive").cast("double") * sum_preceding_rows(
        "n_negative", group_cols, order_col
    )
    sum_cols = [name for name in steps.columns if name not in (*group_cols, order_col)]
    return steps.withColumn("n_wins", n_wins).groupBy(*group_cols).agg(*sums(sum_cols))


def _with_roc_auc(totals: DataFrame) -> DataFrame:
    return totals.withColumn("roc_auc", F.try_divide("n_wins", _n_pairs())).drop(
        "n_wins"
    )


def compute_roc_auc(
    scores: DataFrame, group_cols: Sequence[str] = (), **extra_conditions: Column
) -> DataFrame:
    """Compute each group's class counts and exact ``roc_auc``, which is null if either class is missing.

    ``extra_conditions`` maps output column names to additional conditions to count in the same pass.
    """
    steps = _with_tie_credit(
        with_range_bucket(
            _count_classes(scores, [*group_cols, "score"], **extra_conditions), "score"
        )
    )
    bucket_totals = _merge_steps(steps, [*group_cols, "range_no"], "score")
    return _with_roc_auc(_merge_steps(bucket_totals, group_cols, "range_no"))


def compute_accuracy_and_roc_auc(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's ``n_rows``, ``accuracy`` and exact ``roc_auc`` in one pass over the scores."""
    return compute_roc_auc(scores, group_cols, n_correct=is_correct()).selectExpr(
        *group_cols,
        "coalesce(n_positive + n_negative, 0) AS n_rows",
        "try_divide(n_correct, n_rows) AS accuracy",
        "roc_auc",
    )


def compute_binned_roc_auc(
    scores: DataFrame, group_col: str, n_bins: int = 1000
) -> DataFrame:
    """Approximate each group's ROC AUC to within about 1 / ``n_bins``, using roughly ``n_bins`` equal-frequency bins.

    Only sketches and bin counts are shuffled, regardless of score cardinality. A score that spans
    multiple quantiles gets its own bin, so its rows are not tied with neighbouring scores.
    """
    probabilities = array_literal(k / n_bins for k in range(1, n_bins))
    edges_df = scores.groupBy(group_col).agg(
        F.percentile_approx("score", probabilities, 5 * n_bins).alias("edges")
    )
    # Materialize the edges so that Spark knows their size and can broadcast them if they are small enough.
    joined_df = scores.join(materialize(edges_df, "score-edges"), group_col)
    indexed_df = with_bin_index(joined_df, "place", "score", F.col("edges"), n_bins - 1)
    spans_multiple_quantiles = F.get("edges", F.col("place") + 1).eqNullSafe(
        F.col("score")
    )
    binned_df = indexed_df.withColumn(
        "bin_no", F.col("place") + spans_multiple_quantiles.cast("int")
    )
    steps = _with_tie_credit(
        _count_classes(binned_df, [group_col, "bin_no"])
    ).withColumn("n_bins", F.lit(1))
    return _with_roc_auc(_merge_steps(steps, [group_col], "bin_no")).selectExpr(
        group_col,
        "n_positive + n_negative AS n_rows",
        "int(n_bins) AS n_bins",
        "roc_auc",
    )


def _compute_operating_points(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return with_running_totals(
        _count_classes(scores, [*group_cols, "score"]),
        group_cols,
        "score",
        _CLASS_COUNTS,
    ).selectExpr(
        "*",
        "n_positive_total - n_positive_below AS true_positives",
        "n_negative_total - n_negative_below AS false_positives",
        "try_divide(true_positives, n_positive_total) AS tpr",
        "try_divide(false_positives, n_negative_total) AS fpr",
        "true_positives / (true_positives + false_positives) AS precision_at",
        "2 * true_positives / (true_positives + false_positives + n_positive_total) AS f1",
    )


def threshold_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    return _compute_operating_points(scores, group_cols).selectExpr(
        *group_cols,
        "score AS threshold",
        "true_positives",
        "false_positives",
        "tpr",
        "fpr",
        "precision_at",
    )


def find_best_threshold(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes F1 for each group with positives, breaking ties by highest threshold.

    ``default_f1`` is the baseline for comparison: the F1 when scores above 0.5 are predicted positive.
    """
    n_positive = F.sum("n_positive")
    is_predicted_positive = F.col("score") > 0.5
    true_positives = sum_if(is_predicted_positive, "n_positive")
    false_positives = sum_if(is_predicted_positive, "n_negative")
    return (
        _compute_operating_points(scores, group_cols)
        .where("n_positive_total > 0")
        .groupBy(*group_cols)
        .agg(
            F.max(F.struct("f1", "score", "precision_at", "tpr")).alias("best"),
            (
                2 * true_positives / (n_positive + true_positives + false_positives)
            ).alias("default_f1"),
            (F.sum(F.col("precision_at") * F.col("n_positive")) / n_positive).alias(
                "average_precision"
            ),
        )
        .selectExpr(
            *group_cols,
            "best.score AS threshold",
            "best.f1",
            "best.precision_at",
            "best.tpr AS recall_at",
            "default_f1",
            "average_precision",
        )
    )


def compute_subject_metrics(scores: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC per model and subject. ``worst_rank`` 1 marks a model's lowest-accuracy subject."""
    valid_scores = scores.where("subject_id IS NOT NULL AND prediction IS NOT NULL")
    metrics_df = materialize(
        compute_accuracy_and_roc_auc(valid_scores, ["model_name", "subject_id"]),
        "subject-quality",
    )
    accuracy_counts = metrics_df.groupBy("model_name", "accuracy").agg(
        F.count("*").alias("n")
    )
    ranks_df = with_running_totals(accuracy_counts, ["model_name"], "accuracy", ["n"])
    return metrics_df.join(ranks_df, ["model_name", "accuracy"]).selectExpr(
        *metrics_df.columns, "n_below + 1 AS worst_rank"
    )
