"""Fit MLlib tree models on readings and score batch or streaming DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import index_of_max
from motionsift.operators.features import match_feature_indices, select_features
from motionsift.operators.forests import Forest
from motionsift.schema import SEED
from motionsift.sources.storage import cached

Fitted = TypeVar("Fitted", bound=Model)

_VALUES_PER_TASK = 16_000_000
_SINGLE_TASK_ROWS = 160


class NoTrainingRows(ValueError):
    """Raised when there are no valid training rows."""


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int
    max_depth: int
    max_bins: int = 32
    seed: int = SEED


BINARY_FOREST_SETTINGS = ForestSettings(n_trees=20, max_depth=5)
MULTICLASS_FOREST_SETTINGS = ForestSettings(n_trees=90, max_depth=13)


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its ordered feature names. ``flat_trees`` optionally holds the same trees as arrays."""

    feature_names: tuple[str, ...]
    model: RandomForestClassificationModel | DecisionTreeClassificationModel
    flat_trees: Forest | None = None

    def score(self, readings: DataFrame) -> DataFrame:
        """Replace finite ``features`` with ``raw_score``, ``probability`` and ``prediction``, without a shuffle."""
        scored = (
            self._by_mllib(readings)
            if self.flat_trees is None
            else self._by_flat_trees(readings)
        )
        return scored.withColumn("prediction", index_of_max("probability")).drop(
            "features"
        )

    def _by_flat_trees(self, readings: DataFrame) -> DataFrame:
        """Score with ``flat_trees``, summing and normalizing votes in MLlib's order for bit-identical results."""
        votes = [
            F.col("raw_score")[class_idx]
            for class_idx in range(self.flat_trees.n_classes)
        ]
        total = sum(votes[1:], votes[0])
        probabilities = F.array(*(vote / total for vote in votes))
        return readings.withColumn("raw_score", self.flat_trees.raw_score()).withColumn(
            "probability", probabilities
        )

    def _by_mllib(self, readings: DataFrame) -> DataFrame:
        model = self.model
        param_map = {
            model.featuresCol: "features",
            model.rawPredictionCol: "raw_score",
            model.probabilityCol: "probability",
            model.predictionCol: "",
        }
        scored = model.transform(
            readings.withColumn("features", array_to_vector("features")), param_map
        )
        return scored.withColumns(
            {name: vector_to_array(name) for name in ("raw_score", "probability")}
        )

    def places_in(self, names: Sequence[str]) -> list[int]:
        """Return the zero-based index of each model feature in ``names``, ignoring case."""
        indices = match_feature_indices(self.feature_names, names)
        if len(indices) < len(self.feature_names):
            missing = next(
                name
                for name in self.feature_names
                if not match_feature_indices([name], names)
            )
            raise ValueError(
                f"the model needs the feature {missing!r}, which is not listed"
            )
        return indices

    def inputs_of(self, readings: DataFrame, names: Sequence[str]) -> DataFrame:
        """Select and reorder ``features`` to match the model, given the current feature ``names``."""
        indices = self.places_in(names)
        if indices == list(range(len(names))):
            return readings
        return readings.withColumn("features", select_features(indices))

    def importances(self) -> np.ndarray:
        """Return each feature's normalized decrease in Gini impurity."""
        return self.model.featureImportances.toArray()


@dataclass(frozen=True)
class TrainingSet:
    """Valid readings, partitioned and sorted for training."""

    rows: DataFrame
    feature_names: tuple[str, ...]
    label_counts: dict[int, int]
    is_held: bool = False

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        feature_names: Sequence[str],
        *keys: str,
        label_counts: dict[int, int] | None = None,
    ) -> TrainingSet:
        """Repartition and sort the rows by ``keys``, counting labels unless ``label_counts`` is provided.

        MLlib draws bootstrap samples by row position, so a seed alone does not make a forest
        reproducible. Deterministic partitioning and ordering ensure that the same rows give the same
        model on any cluster, and that a recomputed partition gets the same samples.
        """
        label_counts = label_counts or _count_labels(readings)
        n_partitions = _choose_partition_count(
            sum(label_counts.values()), len(feature_names)
        )
        partitioned = readings.repartition(n_partitions, *keys).sortWithinPartitions(
            *keys
        )
        return cls(
            partitioned.select(*keys, "features", "activity"),
            tuple(feature_names),
            label_counts,
        )

    @contextmanager
    def held(self) -> Iterator[TrainingSet]:
        """Cache the rows so that all fits on this training set or its subsets share one shuffle."""
        with nullcontext() if self.is_held else cached(self.rows):
            yield replace(self, is_held=True)

    @property
    def n_rows(self) -> int:
        return sum(self.label_counts.values())

    def where(self, condition: Column) -> TrainingSet:
        """Filter the rows by a condition on their keys, without repartitioning."""
        filtered = self.rows.where(condition)
        return replace(self, rows=filtered, label_counts=_count_labels(filtered))

    def keep_features(self, indices: Sequence[int]) -> TrainingSet:
        """Return a training set with only the features at the zero-based ``indices``."""
        return replace(
            self,
            rows=self.rows.withColumn("features", select_features(indices)),
            feature_names=tuple(self.feature_names[idx] for idx in indices),
        )

    def fit(self, estimator: Estimator[Fitted]) -> Fitted:
        """Fit an MLlib estimator that takes ``features`` and ``activity``.

        MLlib evaluates its input several times, so the rows are cached even for a single fit.
        Setting the number of classes in the label metadata saves another pass over the data.
        """
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(*self.label_counts, 1) + 1}
        }
        label = (
            F.col("activity").cast("double").alias("activity", metadata=label_metadata)
        )
        with self.held():
            return estimator.fit(
                self.rows.select(array_to_vector("features").alias("features"), label)
            )

    def fit_forest(self, settings: ForestSettings) -> Classifier:
        forest = RandomForestClassifier(
            labelCol="activity",
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            impurity="gini",
            bootstrap=True,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
        )
        # Copy the model to drop the training summary, which references the SparkSession and may not serialize.
        return Classifier(self.feature_names, self.fit(forest).copy())

    def fit_tree(self, max_depth: int, seed: int = SEED) -> Classifier:
        tree = DecisionTreeClassifier(
            labelCol="activity", maxDepth=max_depth, impurity="gini", seed=seed
        )
        return Classifier(self.feature_names, self.fit(tree))


def _count_labels(readings: DataFrame) -> dict[int, int]:
    counts = dict(readings.groupBy("activity").count().collect())
    if not counts:
        raise NoTrainingRows("no row has finite features and a valid label")
    return counts


def _choose_partition_count(n_rows: int, n_features: int) -> int:
    """Return a power-of-two partition count that grows slowly until tasks reach ``_VALUES_PER_TASK``.

    Every task shuffles a histogram for each active tree node, regardless of its row count.
    """
    target_count = max(
        1, math.cbrt(n_rows / _SINGLE_TASK_ROWS), n_rows * n_features / _VALUES_PER_TASK
    )
    return 2 ** math.ceil(math.log2(target_count))
