"""Classification metrics.

The functions take a prediction log: rows with ``model_name``, ``activity``, ``prediction`` and, where needed,
``probability``, ``reading_id``, ``subject_id`` and ``recorded_at``. Metrics aggregate the log to counts
first, so their window functions run over a model's classes, bins or days rather than individual predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.functions.expressions import all_finite, is_finite, sum_if, to_utc_date

EVALUABLE_CONDITION = "prediction IS NOT NULL AND activity >= 0"
_MIN_PROBABILITY = 1e-15


def is_correct() -> Column:
    return F.col("prediction") == F.col("activity")


def accuracy_aggregate() -> Column:
    """Return the aggregate expression for ``accuracy``."""
    return F.avg(is_correct().cast("double")).alias("accuracy")


def filter_valid_probabilities(predictions: DataFrame) -> DataFrame:
    """Return the rows whose probabilities are all in [0, 1]."""
    return predictions.where(
        all_finite("probability")
        & (F.array_min("probability") >= 0)
        & (F.array_max("probability") <= 1)
    )


def _weighted_mean_by_model(value: Column, weight: Column) -> Column:
    """Return a window expression for the per-model weighted mean over a small set of pre-aggregated rows."""
    model_window = Window.partitionBy("model_name")
    return F.sum(value * weight).over(model_window) / F.sum(weight).over(model_window)


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of rows whose prediction equals the label, or ``None`` for empty input."""
    return predictions.select(accuracy_aggregate()).first().accuracy


def accuracy_by_model(predictions: DataFrame) -> DataFrame:
    """Compute each model's accuracy and its majority-class baseline."""
    label_counts = predictions.groupBy("model_name", "activity").agg(
        F.count("*").alias("n"),
        F.count_if(F.expr(EVALUABLE_CONDITION)).alias("judged"),
        F.count_if(F.expr(EVALUABLE_CONDITION) & is_correct()).alias("correct"),
    )
    n_evaluated = F.sum("judged")
    n_correct = F.sum("correct")
    return label_counts.groupBy("model_name").agg(
        F.sum("n").alias("n_rows"),
        n_evaluated.alias("n_judged"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_evaluated).alias("accuracy"),
        F.try_divide(F.max("judged"), n_evaluated).alias("majority_share"),
    )


def _count_outcomes(predictions: DataFrame) -> DataFrame:
    return (
        predictions.where(EVALUABLE_CONDITION)
        .groupBy("model_name", "activity", "prediction")
        .agg(F.count("*").alias("n"))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix, with one row per true and predicted class, including zero counts."""
    outcome = F.array("activity", "prediction")
    n_rows = F.coalesce(F.try_element_at("counts", outcome), F.lit(0))
    activity_total = F.sum("n_rows").over(Window.partitionBy("model_name", "activity"))
    return (
        _count_outcomes(predictions)
        .groupBy("model_name")
        .agg(
            F.array_union(F.collect_set("activity"), F.collect_set("prediction")).alias(
                "classes"
            ),
            F.map_from_entries(F.collect_list(F.struct(outcome, "n"))).alias("counts"),
        )
        .withColumn("activity", F.explode("classes"))
        .withColumn("prediction", F.explode("classes"))
        .select("model_name", "activity", "prediction", n_rows.alias("n_rows"))
        .withColumn("share_of_activity", F.try_divide("n_rows", activity_total))
    )


def compute_per_class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1 for each model, plus its macro and weighted F1."""
    class_no, f1 = F.col("class_no"), F.col("f1")
    return (
        _count_outcomes(predictions)
        .withColumn(
            "class_no", F.explode(F.array_distinct(F.array("activity", "prediction")))
        )
        .groupBy("model_name", "class_no")
        .agg(
            sum_if(F.col("activity") == class_no, "n").alias("n_actual"),
            sum_if(F.col("prediction") == class_no, "n").alias("n_predicted"),
            sum_if(is_correct(), "n").alias("n_correct"),
        )
        .withColumn(
            "class_precision", F.zeroifnull(F.try_divide("n_correct", "n_predicted"))
        )
        .withColumn("class_recall", F.zeroifnull(F.try_divide("n_correct", "n_actual")))
        .withColumn(
            "f1", 2 * F.col("n_correct") / (F.col("n_actual") + F.col("n_predicted"))
        )
        .withColumns(
            {
                "macro_f1": _weighted_mean_by_model(f1, F.lit(1)),
                "weighted_f1": _weighted_mean_by_model(f1, F.col("n_actual")),
            }
        )
    )


def calibration_bins(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean confidence and accuracy in equal-width bins, plus each model's expected calibration error."""
    confidence = F.array_max("probability")
    bin_error = F.abs(F.col("accuracy") - F.col("mean_confidence"))
    return (
        filter_valid_probabilities(predictions.where(EVALUABLE_CONDITION))
        .groupBy(
            "model_name",
            F.least((confidence * n_bins).cast("int"), F.lit(n_bins - 1)).alias(
                "bin_no"
            ),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(confidence).alias("mean_confidence"),
            accuracy_aggregate(),
        )
        .withColumn(
            "calibration_error", _weighted_mean_by_model(bin_error, F.col("n_rows"))
        )
    )


def compute_daily_losses(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, log loss and Brier score by model and UTC day, plus the day-over-day accuracy change."""
    label = F.col("activity")
    log_loss = -F.log(F.greatest(F.get("probability", label), F.lit(_MIN_PROBABILITY)))
    errors = F.transform(
        "probability",
        lambda probability, class_no: probability - (class_no == label).cast("int"),
    )
    brier = F.aggregate(errors, F.lit(0.0), lambda acc, error: acc + error * error)
    previous_day_window = (
        Window.partitionBy("model_name")
        .orderBy(F.unix_date("recorded_day"))
        .rangeBetween(-1, -1)
    )
    return (
        filter_valid_probabilities(predictions.where(EVALUABLE_CONDITION))
        .where("recorded_at IS NOT NULL AND activity < size(probability)")
        .groupBy("model_name", to_utc_date("recorded_at").alias("recorded_day"))
        .agg(
            F.count("*").alias("n_rows"),
            accuracy_aggregate(),
            F.avg(log_loss).alias("log_loss"),
            F.avg(brier).alias("brier"),
        )
        .withColumn(
            "accuracy_change",
            F.col("accuracy") - F.max("accuracy").over(previous_day_window),
        )
    )


def compute_mcnemar_tests(predictions: DataFrame) -> DataFrame:
    """Compute McNemar's test for each pair of models that scored the same readings, ignoring duplicates.

    Readings are first counted by outcome pattern, an array with one entry per model. Models are then
    compared within this small set of patterns, which avoids a self-join of the prediction log.
    """
    outcome = F.struct("model_name", "prediction", is_correct().alias("is_right"))
    pattern_counts = (
        predictions.where(EVALUABLE_CONDITION)
        .groupBy("reading_id")
        .agg(F.sort_array(F.collect_set(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("n"))
    )
    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        pattern_counts.select("*", F.posexplode("verdicts").alias("place", "a"))
        .withColumn(
            "b", F.explode(F.slice("verdicts", F.col("place") + 2, F.size("verdicts")))
        )
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.sum("n").alias("n_shared"),
            sum_if(a_correct & b_correct, "n").alias("both_right"),
            sum_if(a_correct & ~b_correct, "n").alias("only_a_right"),
            sum_if(~a_correct & b_correct, "n").alias("only_b_right"),
            sum_if(~a_correct & ~b_correct, "n").alias("both_wrong"),
            (
                sum_if(F.col("a.prediction") == F.col("b.prediction"), "n") / F.sum("n")
            ).alias("agreement"),
        )
        .withColumn("mcnemar", F.try_divide((only_a - only_b) ** 2, only_a + only_b))
    )


def find_top_confident_errors(predictions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` highest-confidence misclassifications per model and true class, ignoring duplicates.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its local top rows.
    """
    group_keys = ["model_name", "activity"]
    detail_columns = ["reading_id", "subject_id", "prediction", "confidence"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("confidence"), "reading_id"
    )
    return (
        predictions.where(F.expr(EVALUABLE_CONDITION) & ~is_correct())
        .withColumn("confidence", F.get("probability", "prediction"))
        .where(is_finite("confidence"))
        .select(*group_keys, *detail_columns)
        .distinct()
        .select(
            *group_keys,
            F.row_number().over(rank_window).alias("error_rank"),
            *detail_columns,
        )
        .where(F.col("error_rank") <= top_n)
    )
