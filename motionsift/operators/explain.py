"""Explain a deployed forest: per-row feature contributions, permutation importance and accuracy by tree count."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import seeded_uniform
from motionsift.functions.matrices import to_lists, to_matrix
from motionsift.operators.columns import create_dataframe_from_columns
from motionsift.operators.forests import Forest
from motionsift.operators.reduce import sum_batches
from motionsift.schema import SEED


def compute_feature_contributions(
    readings: DataFrame, forest: Forest, class_idx: int = 1
) -> DataFrame:
    """Decompose each scorable reading's class probability into a baseline and per-feature contributions.

    At each split on the decision path, the change in class probability is attributed to the split feature.
    """
    node_probs = np.ascontiguousarray(forest.shares[:, class_idx])
    root_votes = node_probs[forest.roots].sum()

    def compute_contributions(chunk: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(chunk)) * chunk.shape[1]
        contributions = np.zeros(chunk.size)
        for parent, child in pairwise(forest.walk(chunk)):
            flat_indices = row_offsets + forest.feature.take(parent)
            deltas = node_probs.take(child) - node_probs.take(parent)
            contributions += np.bincount(
                flat_indices.ravel(), deltas.ravel(), chunk.size
            )
        return contributions.reshape(chunk.shape)

    @F.arrow_udf(
        f"contributions array<double>, probability_{class_idx} double, top_feature int"
    )
    def explain(features: pa.Array) -> pa.Array:
        contributions = forest.in_chunks(to_matrix(features), compute_contributions)
        fields = {
            "contributions": to_lists(contributions / forest.n_trees),
            f"probability_{class_idx}": pa.array(
                (root_votes + contributions.sum(axis=1)) / forest.n_trees
            ),
            "top_feature": pa.array(
                np.abs(contributions).argmax(axis=1) + 1, pa.int32()
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    explained = readings.withColumns(
        {"baseline": F.lit(root_votes / forest.n_trees), "parts": explain("features")}
    )
    return explained.select("*", "parts.*").drop("features", "parts")


def compute_accuracy_by_tree_count(readings: DataFrame, forest: Forest) -> DataFrame:
    """Compute accuracy on valid readings using the first 1, 2, ... trees, in a single traversal of the forest."""

    def predict_by_tree_count(chunk: np.ndarray) -> np.ndarray:
        return forest.leaf_shares(chunk).cumsum(axis=0).argmax(axis=2).T

    def count_predictions(batch: pa.RecordBatch) -> np.ndarray:
        predictions = forest.in_chunks(
            to_matrix(batch["features"]), predict_by_tree_count
        )
        correct = predictions == batch["activity"].to_numpy()[:, None]
        changed = predictions != predictions[:, -1:]
        return np.array(
            [
                np.full(forest.n_trees, batch.num_rows),
                correct.sum(axis=0),
                changed.sum(axis=0),
            ]
        )

    counts = sum_batches(
        readings.select("features", "activity"), count_predictions, (3, forest.n_trees)
    )
    return create_dataframe_from_columns(
        readings.sparkSession,
        "n_trees int, n_rows bigint, n_correct bigint, n_changed bigint",
        range(1, forest.n_trees + 1),
        *counts.astype(np.int64),
    ).selectExpr(
        "n_trees",
        "n_rows",
        "n_correct",
        "try_divide(n_correct, n_rows) AS accuracy",
        "n_changed",
    )


def _count_rows_per_split_interval(
    readings: DataFrame, thresholds: list[np.ndarray]
) -> np.ndarray:
    """For each feature, count the rows in each interval between its split thresholds."""
    n_intervals = 1 + max(map(len, thresholds))

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        columns = to_matrix(batch["features"]).T
        intervals = (
            np.searchsorted(edges, column) for edges, column in zip(thresholds, columns)
        )
        return np.array(
            [np.bincount(indices, minlength=n_intervals) for indices in intervals]
        )

    return sum_batches(
        readings.select("features"), compute_histograms, (len(thresholds), n_intervals)
    )


def compute_permutation_importance(
    readings: DataFrame, forest: Forest, key: str, n_features: int, seed: int = SEED
) -> DataFrame:
    """Compute the accuracy drop on valid readings when each feature is replaced with a random row's value.

    Predictions depend only on which interval between split thresholds a value falls in. Sampling an
    interval from the exact histogram is therefore equivalent to sampling a row, and avoids a shuffle.
    """
    thresholds = [forest.split_values(feature) for feature in range(n_features)]
    upper_bounds = [np.append(edges, np.inf) for edges in thresholds]
    cumulative_counts = _count_rows_per_split_interval(readings, thresholds).cumsum(
        axis=1
    )
    n_rows = int(cumulative_counts[0, -1])

    def count_correct(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["features"])
        labels = batch["activity"].to_numpy()
        sampled_ranks = np.floor(to_matrix(batch["draws"]) * n_rows)
        votes = [forest.votes(matrix)]
        for feature in range(n_features):
            intervals = np.searchsorted(
                cumulative_counts[feature], sampled_ranks[:, feature], side="right"
            )
            permuted = matrix.copy()
            permuted[:, feature] = upper_bounds[feature][intervals]
            votes.append(forest.votes(permuted))
        return (np.argmax(votes, axis=2) == labels).sum(axis=1)

    draws = F.array(
        *(seeded_uniform(seed, key, F.lit(feature)) for feature in range(n_features))
    )
    readings_with_draws = readings.select("features", "activity", draws.alias("draws"))
    accuracies = sum_batches(readings_with_draws, count_correct, 1 + n_features) / max(
        n_rows, 1
    )
    base_accuracy = accuracies[0]
    permuted_accuracies = accuracies[1:]
    return create_dataframe_from_columns(
        readings.sparkSession,
        "feature_no int, n_rows bigint, base_accuracy double, scrambled_accuracy double, accuracy_drop double",
        range(1, n_features + 1),
        [n_rows] * n_features,
        [base_accuracy] * n_features,
        permuted_accuracies,
        base_accuracy - permuted_accuracies,
    ).where("n_rows > 0")
