import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from motionsift.operators import metrics, ordering, roc
from motionsift.operators.bootstrap import bootstrap_accuracy_interval
from motionsift.plans import evaluation
from motionsift.plans.sql import load_statement
from tests import brute_force
from tests.support import create_df, get_physical_plan, query

SCORES_SCHEMA = "model_name string, score double, activity int"
SCORE_LOG_SCHEMA = "reading_id bigint, model_name string, subject_id bigint, activity int, prediction int"


def test_running_totals_across_many_range_buckets(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANGE_BYTES", 200)
    rng = random.Random(1)
    rows = [("hot", rng.gauss(0, 1e-6), rng.randrange(9)) for _ in range(600)]
    rows += [(f"cold{n % 40}", float(n - 100), 1) for n in range(200)] + [
        ("hot", 1e300, 2),
        ("hot", -1e300, 3),
    ]
    counts_df = create_df(spark, "name string, value double, n bigint", rows)
    assert (
        ordering.with_range_bucket(counts_df, "value")
        .groupBy("range_no")
        .count()
        .agg({"count": "max"})
        .first()[0]
        < 50
    )

    totals = ordering.with_running_totals(counts_df, ["name"], "value", ["n"]).collect()
    assert len(totals) == len(rows)
    for row in totals:
        assert row.n_below == sum(
            n for name, value, n in rows if name == row.name and value < row.value
        )
        assert row.n_total == sum(n for name, _, n in rows if name == row.name)


def test_exact_quantiles_with_ties_and_small_groups(spark):
    groups = {
        "one": [5.0],
        "few": [3.0, 1.0, 2.0],
        "tied": [0.0] * 50 + list(map(float, range(-7, 30))),
    }
    values_df = create_df(
        spark,
        "name string, value double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    edges = (
        ordering.compute_exact_quantiles(values_df, ["name"], "value", 10)
        .select("name", "edge_no", "edge")
        .collect()
    )
    assert sorted(edges) == sorted(
        (name, k, sorted(values)[math.ceil(k * len(values) / 10) - 1])
        for name, values in groups.items()
        for k in range(1, 10)
    )


def test_roc_auc_edge_cases(spark):
    scores_by_model = {
        "tied": [(0.0, 0), (-0.0, 1), (0.0, 1)],
        "perfect": [(0.1, 0), (0.2, 1)],
        "reversed": [(0.2, 0), (0.1, 1)],
        "one class": [(0.1, 1), (0.2, 1)],
    }
    scores_df = create_df(
        spark,
        SCORES_SCHEMA,
        [(name, *row) for name, rows in scores_by_model.items() for row in rows],
    )
    expected = {"tied": 0.5, "perfect": 1.0, "reversed": 0.0, "one class": None}
    assert (
        dict(
            roc.compute_roc_auc(scores_df, ["model_name"])
            .select("model_name", "roc_auc")
            .collect()
        )
        == expected
    )
    assert (
        dict(
            roc.compute_binned_roc_auc(scores_df, "model_name")
            .select("model_name", "roc_auc")
            .collect()
        )
        == expected
    )
    assert roc.compute_roc_auc(scores_df.limit(0)).first().roc_auc is None


def test_metrics_match_mllib(spark):
    rng = random.Random(2)
    scores_df = create_df(
        spark,
        SCORES_SCHEMA,
        [("m", rng.randrange(30 + 10 * (n % 2)) / 40, n % 2) for n in range(500)],
    )
    mllib_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="activity", numBins=0
    ).evaluate(scores_df)
    assert roc.compute_roc_auc(scores_df).first().roc_auc == pytest.approx(mllib_auc)
    predictions_df = scores_df.selectExpr(
        "activity", "double(score > 0.5) AS prediction"
    )
    mllib_accuracy = MulticlassClassificationEvaluator(
        labelCol="activity", metricName="accuracy"
    ).evaluate(predictions_df)
    assert metrics.accuracy(predictions_df) == pytest.approx(mllib_accuracy)


def test_roc_auc_binned(spark, data_dir):
    exact = {
        row["model_name"]: row
        for row in query(data_dir, load_statement("roc_auc_exact"))
    }
    rows = evaluation.roc_auc_binned(spark, data_dir).collect()
    assert {row.model_name for row in rows} == set(exact)
    for row in rows:
        assert (
            row.n_rows
            == exact[row.model_name]["n_positive"] + exact[row.model_name]["n_negative"]
        )
        assert row.roc_auc == pytest.approx(exact[row.model_name]["roc_auc"], abs=0.002)


def test_frequent_score_is_not_binned_with_adjacent_scores(spark):
    rng = random.Random(3)
    scores_by_model = {
        "smooth": [(rng.gauss(n % 2, 1), n % 2) for n in range(6000)],
        "heavy": [(0.5, 0)] * 9001
        + [(0.499, 1)]
        + [(rng.random() * 0.4, 0) for _ in range(1003)],
    }
    scores_df = create_df(
        spark,
        SCORES_SCHEMA,
        [(name, *row) for name, rows in scores_by_model.items() for row in rows],
    )
    binned = {
        row.model_name: row
        for row in roc.compute_binned_roc_auc(scores_df, "model_name").collect()
    }
    assert 900 <= binned["smooth"].n_bins <= 1000
    for name, rows in scores_by_model.items():
        assert binned[name].roc_auc == pytest.approx(
            brute_force.roc_area(rows), abs=0.002
        )


def assert_confidence_interval(row, counts):
    counts = np.array(counts)
    sums = counts[
        np.random.default_rng(0).integers(len(counts), size=(10_000, len(counts)))
    ].sum(axis=1)
    accuracies = sums[:, 1] / sums[:, 0]
    assert (row.n_subjects, row.accuracy) == (
        len(counts),
        counts[:, 1].sum() / counts[:, 0].sum(),
    )
    assert [row.ci_low, row.ci_high] == pytest.approx(
        np.quantile(accuracies, [0.025, 0.975]), abs=0.3 * accuracies.std()
    )


def test_accuracy_bootstrap_interval(spark, data_dir):
    counts_by_model = defaultdict(list)
    per_subject_sql = f"""SELECT model_name, count(*) AS n, sum(correct)::INT AS k FROM ({load_statement("judged_log")})
                      WHERE subject_id IS NOT NULL GROUP BY model_name, subject_id ORDER BY subject_id"""
    for row in query(data_dir, per_subject_sql):
        counts_by_model[row["model_name"]].append((row["n"], row["k"]))
    rows = evaluation.accuracy_bootstrap_interval(spark, data_dir).collect()
    assert len(rows) == len(counts_by_model)
    for row in rows:
        assert_confidence_interval(row, counts_by_model[row.model_name])


def test_bootstrap_over_multiple_blocks_is_deterministic(spark):
    rng = random.Random(4)
    counts_by_model = {
        "many": [(1000, 300)] + [(4, rng.randrange(5)) for _ in range(500)],
        "lone": [(4, 3)],
    }
    rows = [
        (0, name, subject_id, 1, int(i < n_correct))
        for name, counts in counts_by_model.items()
        for subject_id, (n_readings, n_correct) in enumerate(counts)
        for i in range(n_readings)
    ]
    score_log_df = create_df(
        spark,
        SCORE_LOG_SCHEMA,
        [*rows, (0, "many", None, 1, 0), (0, "unjudged", 1, None, 1)],
    )
    intervals = sorted(bootstrap_accuracy_interval(score_log_df).collect())
    assert [row.model_name for row in intervals] == ["lone", "many"]
    assert (
        sorted(bootstrap_accuracy_interval(score_log_df.repartition(5)).collect())
        == intervals
    )
    for row in intervals:
        assert_confidence_interval(row, counts_by_model[row.model_name])


def test_mcnemar_compares_three_models_pairwise(spark):
    predictions = [
        (1, "b", 1),
        (1, "B", 0),
        (1, "c", 1),
        (1, "c", 1),
        (2, "b", 0),
        (2, "c", 2),
        (3, "alone", 1),
    ]
    score_log_df = create_df(
        spark,
        SCORE_LOG_SCHEMA,
        [
            (reading_id, model, 1, 1, prediction)
            for reading_id, model, prediction in predictions
        ],
    )
    assert sorted(metrics.compute_mcnemar_tests(score_log_df).collect()) == [
        ("B", "b", 1, 0, 0, 1, 0, 0.0, 1.0),
        ("B", "c", 1, 0, 0, 1, 0, 0.0, 1.0),
        ("b", "c", 2, 1, 0, 0, 1, 0.5, None),
    ]


def test_top_errors_are_limited_before_shuffle(spark, tiny_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        evaluation.confident_errors_top(spark, tiny_dir)
    )
