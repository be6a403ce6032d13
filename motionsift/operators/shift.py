"""Exact per-feature Kolmogorov-Smirnov distance between two sets of readings.

The distance is the maximum gap between two empirical CDFs. Sorting every value to find it would
shuffle several times the size of the tables, so values are first counted in fixed-width bins (the
``cell`` column). That gives the gap at each bin's upper edge and an upper bound on the gap inside
it. Only bins whose bound exceeds the largest known gap are then counted by distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.functions.expressions import sums
from motionsift.operators.ordering import with_running_totals, sum_preceding_rows
from motionsift.operators.profiling import explode_finite_features, join_field_names
from motionsift.sources.storage import materialize

# The bins cover -1..1, the range of scaled features. Out-of-range values fall into the two outermost
# bins, which adds work to the second pass but does not affect the result.
CELLS_PER_UNIT = 1024

_SIDES = ("train", "test")
_CELL = ["field_no", "cell"]


def _cumulative_fraction(dataset: str, *count_cols: str) -> Column:
    """Return the fraction of a dataset's rows counted in the preceding bins plus ``count_cols``."""
    return F.try_divide(
        sum(map(F.col, count_cols), F.col(f"{dataset}_before")), f"n_{dataset}"
    )


def _find_candidate_cells(values: DataFrame) -> DataFrame:
    """Return each feature's first bin and any bins that may contain a larger gap, with the largest known ``gap``."""
    feature_window = Window.partitionBy("field_no")
    train_start, test_start = (_cumulative_fraction(dataset) for dataset in _SIDES)
    train_end, test_end = (_cumulative_fraction(dataset, dataset) for dataset in _SIDES)
    upper_bound = F.greatest(train_end - test_start, test_end - train_start)
    return (
        values.groupBy(*_CELL)
        .agg(*sums(_SIDES), (F.min("value") < F.max("value")).alias("is_mixed"))
        .select(
            "*",
            *(
                sum_preceding_rows(dataset, ["field_no"], "cell").alias(
                    f"{dataset}_before"
                )
                for dataset in _SIDES
            ),
            *(
                F.sum(dataset).over(feature_window).alias(f"n_{dataset}")
                for dataset in _SIDES
            ),
        )
        .withColumn("gap", F.max(F.abs(train_end - test_end)).over(feature_window))
        .withColumn("is_open", F.col("is_mixed") & (upper_bound > F.col("gap")))
        .where("is_open OR train_before + test_before = 0")
        .drop(*_SIDES)
    )


def _compute_cdf_gaps(values: DataFrame, bins: DataFrame) -> DataFrame:
    """Compute the CDF ``gap`` at every distinct value in the given bins."""
    counts = (
        values.join(bins, _CELL, "left_semi")
        .groupBy(*_CELL, "value")
        .agg(*sums(_SIDES))
    )
    train_cdf, test_cdf = (
        _cumulative_fraction(dataset, f"{dataset}_below", dataset) for dataset in _SIDES
    )
    return (
        with_running_totals(counts, _CELL, "value", _SIDES)
        .join(bins, _CELL)
        .withColumn("gap", F.abs(train_cdf - test_cdf))
    )


def compute_distribution_shift(
    train: DataFrame, test: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's ``ks_distance`` over its finite values, or null if either dataset has none."""
    combined = train.selectExpr("features", "1 AS train", "0 AS test").union(
        test.selectExpr("features", "0", "1")
    )
    clipped = F.least(F.greatest("value", F.lit(-1.0)), F.lit(1.0))
    values = explode_finite_features(combined, *_SIDES).withColumn(
        "cell", ((clipped + 1) * CELLS_PER_UNIT).cast("int")
    )

    bins = materialize(_find_candidate_cells(values), "shift-cells")
    bins_to_refine = bins.where("is_open")
    gaps = (
        bins
        if bins_to_refine.isEmpty()
        else bins.union(_compute_cdf_gaps(values, bins_to_refine).select(bins.columns))
    )
    distances = gaps.groupBy("field_no", "n_train", "n_test").agg(
        F.max("gap").alias("ks_distance")
    )
    return join_field_names(distances, feature_names).fillna(0, ["n_train", "n_test"])
