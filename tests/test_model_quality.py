"""Test model quality thresholds on the largest dataset, which has enough training data to meet them."""

import numpy as np

from motionsift.plans import profiling, signals, streams, training


def compute_accuracy(rows, prediction_col="prediction"):
    return np.mean([row[prediction_col] == row.activity for row in rows])


def test_parameter_search_models_meet_accuracy_thresholds(spark, large_dir):
    rows = training.forest_parameter_search(spark, large_dir).collect()
    assert rows[0].n_usable >= 1500
    assert all(row.accuracy >= (0.85 if row.is_best else 0.75) for row in rows)


def test_feature_importance_aligns_with_class_separation(spark, large_dir):
    separation_df = profiling.wide_class_separation(spark, large_dir).orderBy(
        "f_statistic", ascending=False
    )
    importance_by_field = dict(
        training.wide_feature_importance(spark, large_dir)
        .select("field_no", "importance")
        .collect()
    )
    assert (
        sum(importance_by_field[row.field_no] for row in separation_df.take(280)) > 0.55
    )


def test_full_and_reduced_feature_models_meet_accuracy_thresholds(spark, large_dir):
    rows = training.reduced_feature_model(spark, large_dir).collect()
    assert compute_accuracy(rows, "full_prediction") >= 0.85
    assert compute_accuracy(rows, "reduced_prediction") >= 0.8


def test_each_classifier_family_meets_accuracy_threshold(spark, large_dir):
    accuracy = dict(
        training.classifier_comparison(spark, large_dir)
        .select("family", "accuracy")
        .distinct()
        .collect()
    )
    assert accuracy["forest"] >= 0.85
    assert min(accuracy["tree"], accuracy["logistic"]) >= 0.75


def test_wide_stream_scoring_meets_accuracy_threshold(spark, large_dir):
    assert (
        compute_accuracy(
            streams.wide_stream_score(spark, large_dir)
            .where("activity IS NOT NULL")
            .collect()
        )
        >= 0.85
    )


def test_activity_model_meets_holdout_accuracy_threshold(spark, large_dir):
    rows = signals.samples_to_activity_model(spark, large_dir).collect()
    assert len(rows) >= 2000
    assert rows[0].holdout_accuracy >= 0.6
