"""Feature drift monitoring of streaming inputs against a model's training data."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.expressions import array_literal, to_utc_date
from motionsift.operators.decode import decode_narrow
from motionsift.operators.features import filter_scorable
from motionsift.operators.ordering import compute_exact_quantiles, with_bin_index
from motionsift.operators.profiling import explode_finite_features
from motionsift.schema import NARROW_FEATURES
from motionsift.sources.versions import VersionStore
from motionsift.streaming.monitors import with_arrival_watermark
from motionsift.streaming.sinks import UpsertTable

N_BINS = 10


class Baseline(NamedTuple):
    """Exact deciles and per-bin row counts for each narrow feature in the training data."""

    edges: np.ndarray
    counts: np.ndarray


def _get_feature_row(matrix: np.ndarray) -> Column:
    """Look up the matrix row for ``field_no``."""
    return F.element_at(
        array_literal(matrix.tolist(), "array<double>"), F.col("field_no")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _smoothed_proportions(counts: Column) -> Column:
    """Convert bin counts to proportions, adding a pseudocount of 0.5 to avoid log(0) for empty bins."""
    return F.transform(
        counts, lambda count: (count + 0.5) / (_array_sum(counts) + N_BINS / 2)
    )


def _population_stability_index(actual: Column, expected: Column) -> Column:
    return _array_sum(
        F.zip_with(
            _smoothed_proportions(actual),
            _smoothed_proportions(expected),
            lambda p, q: (p - q) * F.log(p / q),
        )
    )


class FeatureDrift(UpsertTable):
    """Daily population stability index (PSI) of each narrow feature relative to ``training_df``.

    The baseline is computed and persisted on the first run. Restarts reuse it even if the training
    table has changed, because the day's existing counts depend on its bin edges.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        training_df: DataFrame,
        watermark: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir, ["arrival_day", "feature_no"])
        self.training = training_df
        self.watermark = watermark

    def baseline(self) -> Baseline:
        baseline_store = VersionStore(self.spark, f"{self.folder}/baseline")
        if baseline_store.latest() is None:
            deciles_df = compute_exact_quantiles(
                explode_finite_features(filter_scorable(self.training)),
                ["field_no"],
                "value",
                N_BINS,
            )
            baseline_store.publish(deciles_df.write.parquet)

        edges = np.zeros((len(NARROW_FEATURES), N_BINS - 1))
        cumulative_counts = np.zeros((len(NARROW_FEATURES), N_BINS))
        for row in self.spark.read.parquet(baseline_store.latest()).collect():
            edges[row.field_no - 1, row.edge_no - 1] = row.edge
            cumulative_counts[row.field_no - 1, [row.edge_no - 1, -1]] = (
                row.n_at_most,
                row.n_total,
            )
        return Baseline(edges, np.diff(cumulative_counts, prepend=0))

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        baseline = self.baseline()
        readings_df = filter_scorable(decode_narrow(messages_df)).where(
            F.lit(bool(baseline.counts.any()))
        )
        values_df = explode_finite_features(
            with_arrival_watermark(readings_df, self.watermark), "arrived_at"
        )
        bin_counts = F.array(
            *(F.count_if(F.col("bin_no") == bin_no) for bin_no in range(N_BINS))
        )
        return (
            with_bin_index(
                values_df,
                "bin_no",
                "value",
                _get_feature_row(baseline.edges),
                N_BINS - 1,
            )
            .groupBy(F.window("arrived_at", "24 hours"), "field_no")
            .agg(F.count("*").alias("n_messages"), bin_counts.alias("counts"))
            .select(
                to_utc_date("window.start").alias("arrival_day"),
                F.col("field_no").alias("feature_no"),
                "n_messages",
                _population_stability_index(
                    F.col("counts"), _get_feature_row(baseline.counts)
                ).alias("psi"),
            )
        )
