"""Decision rule extraction for binary forests, with one set of feature bounds per leaf."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motionsift.functions.matrices import to_matrix
from motionsift.operators.columns import create_dataframe_from_columns
from motionsift.operators.forests import Forest
from motionsift.operators.reduce import sum_batches

_RULE_SCHEMA = (
    "tree_no int, leaf_no int, depth int, lower_bounds array<double>, upper_bounds array<double>,"
    " probability_1 double, n_rows bigint, n_moving bigint"
)

FeatureBounds = dict[int, float]


def _iter_leaf_bounds(
    forest: Forest, node: int, depth: int, lower: FeatureBounds, upper: FeatureBounds
) -> Iterator[tuple]:
    """Yield the leaves under ``node`` from left to right, each with its depth and the feature bounds along its path."""
    left, right = forest.children[node]
    if left == right:
        yield node, depth, lower, upper
        return
    feature = int(forest.feature[node])
    threshold = float(forest.split_value[node])
    yield from _iter_leaf_bounds(
        forest,
        left,
        depth + 1,
        lower,
        upper | {feature: min(threshold, upper.get(feature, threshold))},
    )
    yield from _iter_leaf_bounds(
        forest,
        right,
        depth + 1,
        lower | {feature: max(threshold, lower.get(feature, threshold))},
        upper,
    )


def extract_leaf_rules(
    readings: DataFrame, forest: Forest, n_features: int
) -> DataFrame:
    """Return each leaf's feature bounds, class-1 probability, and total and moving (class 1) reading counts.

    Expects valid readings. A reading reaches a leaf if lower < value <= upper for every feature. Null means unbounded.
    """
    n_nodes = len(forest.children)

    def count_leaf_visits(batch: pa.RecordBatch) -> np.ndarray:
        leaves = forest.in_chunks(
            to_matrix(batch["features"]),
            lambda chunk: deque(forest.walk(chunk), maxlen=1).pop().T,
        )
        return np.bincount(
            (2 * leaves + batch["activity"].to_numpy()[:, None]).ravel(),
            minlength=2 * n_nodes,
        )

    counts = (
        sum_batches(
            readings.select("features", "activity"), count_leaf_visits, 2 * n_nodes
        )
        .astype(int)
        .reshape(-1, 2)
    )
    rules = [
        (
            tree_no,
            leaf_no,
            depth,
            *(
                [bounds.get(feature) for feature in range(n_features)]
                for bounds in leaf_bounds
            ),
            forest.shares[leaf, 1],
            counts[leaf].sum(),
            counts[leaf, 1],
        )
        for tree_no, root in enumerate(forest.roots)
        for leaf_no, (leaf, depth, *leaf_bounds) in enumerate(
            _iter_leaf_bounds(forest, root, 0, {}, {})
        )
    ]
    return create_dataframe_from_columns(
        readings.sparkSession, _RULE_SCHEMA, *zip(*rules)
    )
