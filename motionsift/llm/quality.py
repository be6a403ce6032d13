"""A document quality classifier: pooled random-indexing vectors, a two-layer MLP and temperature scaling."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import seeded_uniform
from motionsift.functions.matrices import to_lists
from motionsift.llm.adam import minimize
from motionsift.llm.arrays import RaggedArray
from motionsift.llm.frames import select_id_and_text, store
from motionsift.llm.word_vectors import N_FEATURES, WordVectors

KEEP_THRESHOLD = 0.3

_N_HIDDEN = 32
_N_STEPS = 1500
_BATCH_ROWS = 128
_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Labels are smoothed as in Platt scaling, so a small, perfectly classified sample cannot drive it to zero.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=loss))


class MLP:
    """A binary classifier over standardized features, with one ReLU hidden layer and a single output."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int) -> None:
        """Train on minibatches. If either class is missing, the model just predicts the smoothed positive rate."""
        rng = np.random.default_rng(seed)
        self.centre, self.scale = 0.0, 1.0
        self.weights = [
            rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], _N_HIDDEN)),
            np.zeros(_N_HIDDEN),
            np.zeros(_N_HIDDEN),
            np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)]),
        ]
        if len(np.unique(labels)) == 2:
            self.centre = features.mean(axis=0)
            self.scale = features.std(axis=0) + 0.05
            batches = iter(rng.integers(len(labels), size=(_N_STEPS, _BATCH_ROWS)))
            minimize(
                self.weights,
                lambda: self._gradients(features, labels, next(batches)),
                _N_STEPS,
                _RATE,
            )

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w_hidden, b_hidden, w_out, b_out = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ w_hidden + b_hidden, 0)
        return inputs, hidden, hidden @ w_out + b_out

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray, batch: np.ndarray
    ) -> list[np.ndarray]:
        w_hidden, _, w_out, _ = self.weights
        inputs, hidden, logits = self._layers(features[batch])
        error = (_sigmoid(logits) - labels[batch]) / len(batch)
        delta = np.outer(error, w_out) * (hidden > 0)
        grad_w_hidden = inputs.T @ delta + _WEIGHT_DECAY * w_hidden
        grad_w_out = error @ hidden + _WEIGHT_DECAY * w_out
        return [grad_w_hidden, delta.sum(axis=0), grad_w_out, error.sum()]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]


def _apply_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    return F.arrow_udf(function, return_type)(F.col("text").cast("string"))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier whose scores depend only on a document's full text. Null text is treated as empty."""

    vectors: WordVectors
    network: MLP
    temperature: float
    n_examples: int

    def _probability(self) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    self.network.logits(self.vectors.pool(texts)) / self.temperature
                )
            )

        return _apply_text_udf(predict_proba, "double")

    def score(self, docs: DataFrame, threshold: float = KEEP_THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` (P(label = 1)) and ``predicted`` (0 or 1) for each row, regardless of its id."""
        scored = select_id_and_text(docs).select(
            "doc_id", self._probability().alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_rejected(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving all columns unchanged. Does not shuffle."""
        return docs.where(self._probability() >= threshold)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Take a seeded sample of at most ``max_examples`` labelled ids and join them to their texts."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sampled = valid_labels.where(
        seeded_uniform(seed, "doc_id") * valid_labels.count() < max_examples
    )
    deduplicated = sampled.groupBy("doc_id").agg(F.min("quality").alias("label"))
    selected_labels = deduplicated.orderBy(
        seeded_uniform(seed, "doc_id"), "doc_id"
    ).limit(max_examples)
    return select_id_and_text(docs).join(F.broadcast(selected_labels), "doc_id")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all of ``docs``, and a classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The network is trained on the pooled vectors of at most ``max_examples`` labelled documents, with 20% held out for
    temperature calibration. Null labels and labels with no matching document are ignored. Conflicting labels for an id
    resolve to the minimum, and rows are deduplicated by id. With fewer than two classes, or no documents, every text
    scores the smoothed positive rate.
    """
    vectors = WordVectors.learn(docs)
    pooled = _apply_text_udf(
        lambda texts: to_lists(vectors.pool(texts)), "array<double>"
    )
    examples = _sample_labelled_texts(docs, labels, max_examples, seed).withColumn(
        "features", pooled
    )
    examples = examples.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    examples = store(
        examples.withColumn("draw", seeded_uniform(seed, "doc_id")), "quality-examples"
    )
    table = examples.toArrow().sort_by("draw")
    features = RaggedArray.of_lists(table["features"]).values.reshape(-1, N_FEATURES)
    targets = table["label"].to_numpy()

    is_calibration = np.zeros(len(targets), bool)
    for label in (0, 1):
        is_calibration[
            np.flatnonzero(targets == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = MLP(features[~is_calibration], targets[~is_calibration], seed)
    temperature = fit_temperature(
        network.logits(features[is_calibration]), targets[is_calibration]
    )
    return QualityModel(vectors, network, temperature, len(targets))
