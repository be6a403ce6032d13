"""Scoring with deployed forests, which are stored as tables with one row per node."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import index_of_max
from motionsift.functions.matrices import to_lists, to_matrix
from motionsift.operators.columns import create_dataframe_from_columns
from motionsift.operators.roc import compute_accuracy_and_roc_auc

# A forest is sent to every executor. This many nodes, enough for 90 full trees of depth 13, take
# about 130 MB with seven classes.
MAX_NODES = 1_500_000

# (tree, row) pairs per traversal batch: large enough to amortise NumPy overhead, small enough to fit in CPU cache.
_TRAVERSAL_BATCH_SIZE = 32_768


class ForestTooLarge(ValueError):
    """Raised when a forest has too many nodes to be sent to the executors at once."""


@dataclass(frozen=True, eq=False)
class Forest:
    """A forest stored as flat node arrays. Both child pointers of a leaf refer to the leaf itself."""

    name: str
    roots: np.ndarray
    feature: np.ndarray
    split_value: np.ndarray
    children: np.ndarray
    shares: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: DataFrame, name: str) -> Forest:
        """Load the named model from a table with the ``forest_nodes`` schema.

        Raises ``ForestTooLarge`` if the model has more than ``MAX_NODES`` nodes.
        """
        table = nodes.where(F.col("model_name") == name).limit(MAX_NODES + 1).toArrow()
        if table.num_rows == 0:
            raise ValueError(f"no stored forest is named {name!r}")
        if table.num_rows > MAX_NODES:
            raise ForestTooLarge(f"forest {name!r} has more than {MAX_NODES} nodes")

        tree_ids, node_ids, left_ids, right_ids = (
            table[column].to_pylist()
            for column in ("tree_no", "node_no", "left_no", "right_no")
        )
        index_by_node = {
            key: index for index, key in enumerate(zip(tree_ids, node_ids))
        }
        try:
            roots = np.array(
                [index_by_node[tree_no, 0] for tree_no in sorted(set(tree_ids))]
            )
            children = np.array(
                [
                    [
                        index_by_node[tree_no, child_no if child_no >= 0 else node_no]
                        for child_no in child_ids
                    ]
                    for tree_no, node_no, *child_ids in zip(
                        tree_ids, node_ids, left_ids, right_ids
                    )
                ]
            )
        except KeyError as error:
            raise ValueError(
                f"forest {name!r} lacks (tree, node) {error.args[0]}"
            ) from None
        return cls(
            name=name,
            roots=roots,
            feature=np.maximum(table["feature_no"].to_numpy() - 1, 0),
            split_value=table["split_value"].to_numpy(),
            children=children,
            shares=to_matrix(table["class_shares"].combine_chunks()),
            depth=_compute_max_depth(name, roots, children),
        )

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    @property
    def n_classes(self) -> int:
        return self.shares.shape[1]

    def split_values(self, feature: int) -> np.ndarray:
        """Return the sorted, distinct split thresholds across all trees for a zero-based feature index."""
        is_internal = self.children[:, 0] != self.children[:, 1]
        return np.unique(self.split_value[is_internal & (self.feature == feature)])

    def walk(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse all trees, yielding the current node indices at each level with shape (trees, rows)."""
        values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        node_indices = np.repeat(self.roots[:, None], len(matrix), axis=1)
        yield node_indices
        for _ in range(self.depth):
            goes_right = values.take(
                row_offsets + self.feature.take(node_indices)
            ) > self.split_value.take(node_indices)
            node_indices = self.children.take(2 * node_indices + goes_right)
            yield node_indices

    def leaf_shares(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf class probabilities for each tree and row, with shape (trees, rows, classes)."""
        return self.shares.take(deque(self.walk(matrix), maxlen=1).pop(), axis=0)

    def in_chunks(
        self, matrix: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``compute`` to row chunks sized for this forest and concatenate the results."""
        if len(matrix) and self.feature.max() >= matrix.shape[1]:
            raise ValueError(
                f"forest {self.name!r} needs more than {matrix.shape[1]} features"
            )
        n_chunks = 1 + len(matrix) * self.n_trees // _TRAVERSAL_BATCH_SIZE
        return np.concatenate(
            [compute(chunk) for chunk in np.array_split(matrix, n_chunks)]
        )

    def votes(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's class probabilities summed over all trees."""
        return self.in_chunks(matrix, lambda chunk: self.leaf_shares(chunk).sum(axis=0))

    def raw_score(self) -> Column:
        """Return the class votes for the ``features`` column, or null if any feature is not finite."""

        @F.arrow_udf("array<double>")
        def forest_votes(features: pa.Array) -> pa.Array:
            matrix = to_matrix(features)
            return to_lists(
                self.votes(matrix), missing=~np.isfinite(matrix).all(axis=1)
            )

        return forest_votes("features")

    def score(self, readings: DataFrame) -> DataFrame:
        """Replace ``features`` with ``raw_score``, ``probability`` and ``prediction``, without a shuffle."""
        votes = F.col("raw_score")
        probabilities = F.array(
            *(votes[class_no] / self.n_trees for class_no in range(self.n_classes))
        )
        output_columns = {
            "probability": F.when(votes.isNotNull(), probabilities),
            "prediction": index_of_max(votes),
        }
        return (
            readings.withColumn("raw_score", self.raw_score())
            .withColumns(output_columns)
            .drop("features")
        )


def _compute_max_depth(name: str, roots: np.ndarray, children: np.ndarray) -> int:
    frontier = roots
    for depth in range(len(children)):
        frontier = np.unique(children[frontier[children[frontier, 0] != frontier]])
        if len(frontier) == 0:
            return depth
    raise ValueError(f"forest {name!r} has a cycle")


def compare_forests(readings: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Evaluate binary forest classifiers on usable readings in a single scan.

    ``is_best`` flags the forest with the highest ROC AUC. Ties are broken by input order.
    """
    score_structs = [
        F.struct(F.lit(index).alias("place"), forest.raw_score().alias("votes"))
        for index, forest in enumerate(forests)
    ]
    scores = readings.select("activity", F.inline(F.array(*score_structs))).withColumns(
        {"score": F.get("votes", 1), "prediction": index_of_max("votes")}
    )
    metrics_by_forest = [(0, None, None)] * len(forests)
    for index, *metrics in compute_accuracy_and_roc_auc(scores, ["place"]).collect():
        metrics_by_forest[index] = metrics
    n_rows, accuracies, roc_aucs = zip(*metrics_by_forest)
    best_index = np.argmax([auc or 0 for auc in roc_aucs])
    return create_dataframe_from_columns(
        readings.sparkSession,
        "model_name string, n_rows bigint, accuracy double, roc_auc double, is_best boolean",
        [forest.name for forest in forests],
        n_rows,
        accuracies,
        roc_aucs,
        np.arange(len(forests)) == best_index,
    )
