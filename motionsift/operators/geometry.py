"""Multivariate feature analysis: correlation, PCA and k-means clustering.

All operators expect scorable readings. Each pass aggregates them into a matrix whose size depends on
the feature count rather than the row count, and only that matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.matrices import to_lists, to_matrix
from motionsift.operators.columns import create_dataframe_from_columns
from motionsift.operators.reduce import sum_batches
from motionsift.sources.storage import cached

_ROWS_PER_CHUNK = 128


def compute_mean_and_covariance(
    readings: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and sample covariance matrix in one pass. Return zeros for empty input.

    Values are shifted by the first reading for numerical stability. This avoids catastrophic cancellation
    with large offsets and small variances, and gives constant features a variance of exactly 0.
    """
    features = readings.select("features")
    first_row = features.first()
    if first_row is None:
        return np.zeros(n_features), np.zeros((n_features, n_features))
    origin = np.array(first_row.features)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        shifted = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch["features"]) - origin]
        )
        return np.triu(shifted.T @ shifted)

    upper = sum_batches(features, compute_gram_matrix, (n_features + 1, n_features + 1))
    n_rows = upper[0, 0]
    sums = upper[0, 1:]
    cross_products = (upper + np.triu(upper, 1).T)[1:, 1:]
    return origin + sums / n_rows, (
        cross_products - np.outer(sums, sums) / n_rows
    ) / max(n_rows - 1, 1)


def find_correlated_features(
    readings: DataFrame, feature_names: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Return one row per feature pair whose absolute Pearson correlation is at least ``threshold``."""
    _, covariance = compute_mean_and_covariance(readings, len(feature_names))
    variance = np.diag(covariance)
    stddev = np.sqrt(np.where(variance > 0, variance, np.nan))
    correlation = np.clip(covariance / np.outer(stddev, stddev), -1, 1)
    indices_a, indices_b = np.nonzero(np.triu(np.abs(correlation) >= threshold, 1))
    return create_dataframe_from_columns(
        readings.sparkSession,
        "field_a int, field_b int, name_a string, name_b string, correlation double",
        indices_a + 1,
        indices_b + 1,
        [feature_names[index] for index in indices_a],
        [feature_names[index] for index in indices_b],
        correlation[indices_a, indices_b],
    )


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A PCA model of centred, unscaled features. It has no components if all features are constant."""

    mean: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, readings: DataFrame, n_features: int, n_components: int = 10
    ) -> PrincipalComponents:
        mean, covariance = compute_mean_and_covariance(readings, n_features)
        total_variance = float(np.trace(covariance))
        variances, eigenvectors = np.linalg.eigh(covariance)
        top_indices = np.argsort(-variances)[
            : n_components if total_variance > 0 else 0
        ]
        loadings = eigenvectors.T[top_indices]
        # An eigenvector's sign is arbitrary; making its largest-magnitude entry positive keeps runs comparable.
        largest = loadings[np.arange(len(top_indices)), np.abs(loadings).argmax(axis=1)]
        return cls(
            mean,
            np.maximum(variances[top_indices], 0),
            loadings * np.sign(largest)[:, None],
            total_variance,
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        explained_variance_ratio = self.variances / self.total_variance
        return create_dataframe_from_columns(
            spark,
            "component_no int, variance double, variance_share double, cumulative_share double,"
            " loadings array<double>",
            range(1, len(explained_variance_ratio) + 1),
            self.variances,
            explained_variance_ratio,
            explained_variance_ratio.cumsum(),
            self.loadings,
        )

    def project(self, readings: DataFrame) -> DataFrame:
        """Replace ``features`` with ``coordinates``, their projection onto the principal components."""

        @F.arrow_udf("array<double>")
        def project_features(features: pa.Array) -> pa.Array:
            return to_lists((to_matrix(features) - self.mean) @ self.loadings.T)

        return readings.withColumn("coordinates", project_features("features")).drop(
            "features"
        )


def _squared_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    diffs = (
        chunk[:, None] - centroids
        for chunk in np.array_split(matrix, 1 + len(matrix) // _ROWS_PER_CHUNK)
    )
    return np.concatenate([np.einsum("rcf,rcf->rc", diff, diff) for diff in diffs])


def _cluster_sums_and_counts(matrix: np.ndarray, is_member: np.ndarray) -> np.ndarray:
    """Return the feature sums followed by the row count for each cluster (a column of ``is_member``)."""
    return np.column_stack([is_member.T.astype(float) @ matrix, is_member.sum(axis=0)])


def _update_centroids(readings: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["features"])
        assignments = _squared_distances(matrix, centroids).argmin(axis=1)
        return _cluster_sums_and_counts(
            matrix, assignments[:, None] == np.arange(len(centroids))
        )

    totals = sum_batches(
        readings.select("features"),
        sum_by_cluster,
        (len(centroids), centroids.shape[1] + 1),
    )
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.divide(sums, counts, out=centroids.copy(), where=counts > 0)


def cluster_from_label_centroids(
    readings: DataFrame, n_features: int, labels: Sequence[int], max_passes: int = 20
) -> DataFrame:
    """Run k-means initialised with each label's mean, replacing ``features`` with ``cluster_no`` and ``distance``.

    Each cluster is numbered after the label that initialised it. MLlib's k-means is not used because
    it does not accept custom initial centroids.
    """

    def sum_by_label(batch: pa.RecordBatch) -> np.ndarray:
        activity = batch["activity"].to_numpy(zero_copy_only=False)
        return _cluster_sums_and_counts(
            to_matrix(batch["features"]), activity[:, None] == np.array(labels)
        )

    with cached(readings.select("features", "activity")) as points:
        totals = sum_batches(points, sum_by_label, (len(labels), n_features + 1))
        has_rows = totals[:, -1] > 0
        cluster_ids, centroids = (
            np.array(labels, np.int32)[has_rows],
            totals[has_rows, :-1] / totals[has_rows, -1:],
        )
        for _ in range(max_passes if has_rows.any() else 0):
            previous_centroids, centroids = centroids, _update_centroids(
                points, centroids
            )
            if np.allclose(centroids, previous_centroids, rtol=1e-14, atol=1e-15):
                break

    @F.arrow_udf("cluster_no int, distance double")
    def assign_cluster(features: pa.Array) -> pa.Array:
        sq_dists = _squared_distances(to_matrix(features), centroids)
        columns = {
            "cluster_no": cluster_ids[sq_dists.argmin(axis=1)],
            "distance": np.sqrt(sq_dists.min(axis=1)),
        }
        return pa.record_batch(columns).to_struct_array()

    clustered = readings.where(F.lit(len(centroids) > 0)).withColumn(
        "nearest", assign_cluster("features")
    )
    return clustered.selectExpr("* EXCEPT (features, nearest)", "nearest.*")
