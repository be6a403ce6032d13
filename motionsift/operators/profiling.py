"""Univariate feature statistics.

Readings are exploded into (``field_no``, ``value``) pairs and partially aggregated before the shuffle.
This generates one short loop, whereas one column per feature would generate thousands of lines of code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.functions.expressions import (
    array_literal,
    finite_or_null,
    is_finite,
    value_if,
)
from motionsift.operators.columns import create_dataframe_from_columns, stack
from motionsift.operators.features import assemble_features

# Spark falls back to sort-based aggregation once a task's hash table reaches 128 sketches.
_SKETCHES_PER_BATCH = 120


def _explode_features(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded_df = readings.selectExpr(
        *passthrough_cols, "posexplode(features) AS (place, value)"
    )
    return exploded_df.selectExpr(*passthrough_cols, "place + 1 AS field_no", "value")


def explode_finite_features(readings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each reading into one row per finite feature, with a 1-based ``field_no`` and its ``value``."""
    return _explode_features(readings, *passthrough_cols).where(is_finite("value"))


def join_field_names(stats_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Join field names to their statistics. Fields without statistics get a row of nulls."""
    schema = "field_no int, field_name string"
    fields_df = create_dataframe_from_columns(
        stats_df.sparkSession, schema, range(1, len(feature_names) + 1), feature_names
    )
    return fields_df.join(stats_df, "field_no", "left")


def _zero_if_constant(dispersion: Column, value_col: str) -> Column:
    """Force ``dispersion`` to 0 for constant values, since merging moments across tasks adds rounding error."""
    return dispersion * (F.min(value_col) < F.max(value_col)).cast("int")


def profile_features(readings: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each feature's null and non-finite counts, and summary statistics of its finite values."""
    stats_df = (
        _explode_features(readings)
        .withColumn("finite", finite_or_null("value"))
        .groupBy("field_no")
        .agg(
            (F.count("*") - F.count("value")).alias("n_null"),
            (F.count("value") - F.count("finite")).alias("n_not_finite"),
            F.count("finite").alias("n_finite"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
            F.avg("finite").alias("mean_value"),
            _zero_if_constant(F.stddev_samp("finite"), "finite").alias("std"),
        )
    )
    return join_field_names(stats_df, feature_names).fillna(
        0, ["n_null", "n_not_finite", "n_finite"]
    )


def compute_approx_bin_edges(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_bins: int = 32,
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate equal-frequency bin edges for each of ``feature_cols`` using a bounded-size quantile sketch.

    Each edge is an observed value with a rank error of at most ``relative_error`` times the value count. Columns
    are processed in batches, and each scan reads only the columns in its batch.
    """
    probabilities = array_literal(k / n_bins for k in range(1, n_bins))
    agg_exprs = [
        F.count("*").alias("n_values"),
        F.percentile_approx("value", probabilities, int(1 / relative_error)).alias(
            "edges"
        ),
    ]

    def compute_batch_quantiles(start: int) -> DataFrame:
        readings = assemble_features(
            df, feature_cols[start : start + _SKETCHES_PER_BATCH]
        )
        return (
            explode_finite_features(readings)
            .groupBy((F.col("field_no") + start).alias("field_no"))
            .agg(*agg_exprs)
        )

    return (
        stack(
            map(
                compute_batch_quantiles,
                range(0, len(feature_cols), _SKETCHES_PER_BATCH),
            )
        )
        .selectExpr("field_no", "n_values", "posexplode(edges) AS (place, edge)")
        .selectExpr("field_no", "place + 1 AS edge_no", "n_values", "edge")
    )


def compute_class_separation(
    readings: DataFrame, feature_names: Sequence[str], labels: Sequence[int]
) -> DataFrame:
    """Compute each feature's per-class means and one-way ANOVA F-statistic. Expects valid readings."""
    n = F.col("n")
    mean = F.col("mean")
    field_window = Window.partitionBy("field_no")
    class_means = F.array(
        *(value_if(F.col("activity") == label, mean) for label in labels)
    )
    mean_square_between = F.try_divide(
        F.sum(n * (mean - F.col("grand_mean")) ** 2), F.count("*") - 1
    )
    mean_square_within = F.try_divide(
        F.sum(n * F.col("variance")), F.sum(n) - F.count("*")
    )
    stats_df = (
        _explode_features(readings, "activity")
        .groupBy("field_no", "activity")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            _zero_if_constant(F.var_pop("value"), "value").alias("variance"),
        )
        .withColumn(
            "grand_mean",
            F.sum(n * mean).over(field_window) / F.sum(n).over(field_window),
        )
        .groupBy("field_no")
        .agg(
            class_means.alias("class_means"),
            F.try_divide(mean_square_between, mean_square_within).alias("f_statistic"),
        )
    )
    null_means = array_literal([None] * len(labels))
    return join_field_names(stats_df, feature_names).withColumn(
        "class_means", F.coalesce("class_means", null_means)
    )
