"""Logistic regression baselines for the forest models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionsift.functions.matrices import to_matrix
from motionsift.operators.classifiers import NoTrainingRows, TrainingSet
from motionsift.operators.columns import create_dataframe_from_columns


def fit_binary_logistic_regression(
    training_set: TrainingSet, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a binary logistic regression and return its intercept and coefficients.

    The objective is mean log loss plus ``l2_penalty`` times the sum of squared weights. It has a unique
    minimum and the solver runs to convergence, so the result is reproducible.
    """
    if set(training_set.label_counts) != {0, 1}:
        raise NoTrainingRows("a two-class model needs rows of both classes")
    estimator = LogisticRegression(
        labelCol="activity",
        family="binomial",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=1000,
        tol=1e-13,
    )
    model = training_set.fit(estimator)
    terms = ["intercept", *training_set.feature_names]
    return create_dataframe_from_columns(
        training_set.rows.sparkSession,
        "term string, coefficient double, objective double, n_rows bigint",
        terms,
        [model.intercept, *model.coefficients.toArray()],
        [model.summary.objectiveHistory[-1]] * len(terms),
        [training_set.n_rows] * len(terms),
    )


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """A multinomial logistic regression model that predicts only labels seen in training."""

    labels: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, training_set: TrainingSet, l2_penalty: float = 0.025, max_iter: int = 50
    ) -> LinearClassifier:
        estimator = LogisticRegression(
            labelCol="activity",
            family="multinomial",
            regParam=2 * l2_penalty,
            maxIter=max_iter,
            tol=1e-4,
        )
        model = training_set.fit(estimator)
        labels = np.array(sorted(training_set.label_counts), np.int32)
        return cls(
            labels,
            model.coefficientMatrix.toArray()[labels],
            model.interceptVector.toArray()[labels],
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction``. All features must be finite."""

        @F.arrow_udf("int")
        def predict_label(features: pa.Array) -> pa.Array:
            margins = to_matrix(features) @ self.weights.T + self.intercepts
            return pa.array(self.labels[margins.argmax(axis=1)])

        return readings.withColumn("prediction", predict_label("features")).drop(
            "features"
        )
