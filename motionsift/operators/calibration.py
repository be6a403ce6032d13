"""Calibrate binary classification scores with exact isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each balanced score range is
therefore pooled independently, and the few remaining pools are merged in a tree reduction.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.operators.joins import salted_join
from motionsift.operators.metrics import filter_valid_probabilities
from motionsift.operators.ordering import with_range_bucket
from motionsift.operators.roc import with_score
from motionsift.sources.storage import materialize

_RANGE_MERGE_FAN_IN = 128


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge one model's adjacent steps until their positive rates are strictly increasing.

    Integer arithmetic keeps the comparison exact.
    """
    steps, pools = steps.sort_by("low"), []
    for last, (n, n_positive) in enumerate(
        zip(steps["n"].to_pylist(), steps["n_positive"].to_pylist())
    ):
        first = last
        while pools and pools[-1][3] * n >= n_positive * pools[-1][2]:
            first, _, prev_n, prev_n_positive = pools.pop()
            n = n + prev_n
            n_positive = n_positive + prev_n_positive
        pools.append((first, last, n, n_positive))
    first_indices, last_indices, n, n_positive = map(list, zip(*pools))
    starts = {
        name: steps[name].take(first_indices)
        for name in ("model_name", "low", "low_range")
    }
    ends = {name: steps[name].take(last_indices) for name in ("high", "high_range")}
    return pa.table(starts | ends | {"n": n, "n_positive": n_positive})


def _fit_isotonic_knots(score_counts: DataFrame) -> DataFrame:
    """Fit each model's calibration curve and return its knots as ``range_no``, ``score`` and ``value``."""
    bounds = [
        "score AS low",
        "range_no AS low_range",
        "score AS high",
        "range_no AS high_range",
    ]
    pools = score_counts.where("n > 0").selectExpr(
        "model_name", *bounds, "n", "n_positive"
    )
    for keys in (
        ["low_range"],
        [F.floor(F.col("low_range") / _RANGE_MERGE_FAN_IN)],
        [],
    ):
        pools = pools.groupBy("model_name", *keys).applyInArrow(
            _pool_adjacent_violators, pools.schema.toNullable()
        )
    endpoints = "stack(2, low_range, low, high_range, high) AS (range_no, score)"
    return materialize(
        pools.selectExpr("model_name", endpoints, "n_positive / n AS value").distinct(),
        "knots",
    )


def _interpolate_scores(score_counts: DataFrame, knots: DataFrame) -> DataFrame:
    """Interpolate each score's ``calibrated`` value from the nearest knots in its own or the surrounding ranges."""
    range_keys = ["model_name", "range_no"]
    knot = F.when(F.isnotnull("value"), F.struct("score", "value"))
    points = score_counts.join(knots, [*range_keys, "score"], "left")

    def find_nearest_knots(
        lower: Column, upper: Column, keys: list[str], order_col: str, frame_end: int
    ) -> list[Column]:
        window = Window.partitionBy(*keys).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return [
            F.max(lower).over(window.orderBy(order_col)),
            F.min(upper).over(window.orderBy(F.desc(order_col))),
        ]

    range_bounds = points.groupBy(*range_keys).agg(
        F.max(knot).alias("highest"), F.min(knot).alias("lowest")
    )
    prev_knot, next_knot = find_nearest_knots(
        F.col("highest"), F.col("lowest"), ["model_name"], "range_no", -1
    )
    fallback_knots = range_bounds.select(
        *range_keys, prev_knot.alias("earlier"), next_knot.alias("later")
    )
    lower, upper = find_nearest_knots(
        knot, knot, range_keys, "score", Window.currentRow
    )
    neighbours = {"a": F.coalesce(lower, "earlier"), "b": F.coalesce(upper, "later")}
    bracketed = points.join(fallback_knots, range_keys).withColumns(neighbours)
    interpolated = (
        "a.value + (b.value - a.value) * try_divide(score - a.score, b.score - a.score)"
    )
    return bracketed.selectExpr(
        "model_name",
        "score",
        "n_rows",
        f"coalesce({interpolated}, a.value, b.value) AS calibrated",
    )


def recalibrate(predictions: DataFrame, fit_condition: Column) -> DataFrame:
    """Return the deduplicated binary predictions with each ``score`` and its ``calibrated`` value.

    Each model's calibration curve is the non-decreasing least-squares fit to its labelled rows that satisfy
    ``fit_condition``, which are flagged ``in_fit``. The curve is linear between their scores and constant outside
    that range. ``calibrated`` is null for a model with no such rows.
    """
    in_fit = F.coalesce(
        F.col("activity").isin(0, 1) & fit_condition, F.lit(False)
    ).alias("in_fit")
    binary_df = with_score(
        filter_valid_probabilities(predictions.where("size(probability) = 2"))
    )
    scores = materialize(
        binary_df.select(
            "model_name", "reading_id", "activity", in_fit, "score"
        ).distinct(),
        "scores",
    )
    count_exprs = [
        F.count_if("in_fit").alias("n"),
        F.expr("count_if(in_fit AND activity = 1) AS n_positive"),
    ]
    score_counts = with_range_bucket(
        scores.groupBy("model_name", "score").agg(
            F.count("*").alias("n_rows"), *count_exprs
        ),
        "score",
    )
    calibration_map = materialize(
        _interpolate_scores(score_counts, _fit_isotonic_knots(score_counts)),
        "corrections",
    )
    calibrated = salted_join(
        scores, calibration_map, ["model_name", "score"], ["reading_id"], "n_rows"
    )
    return calibrated.select(*scores.columns, "calibrated")
