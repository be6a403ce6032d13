"""Stream scoring with champion/challenger retraining on the stream's labelled messages."""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from motionsift.functions.expressions import seeded_uniform
from motionsift.operators.classifiers import (
    BINARY_FOREST_SETTINGS,
    Classifier,
    ForestSettings,
    TrainingSet,
)
from motionsift.operators.columns import union_with_source_name, with_literal_column
from motionsift.operators.decode import decode_narrow
from motionsift.operators.features import filter_scorable, filter_usable
from motionsift.operators.roc import compute_roc_auc, with_score
from motionsift.operators.split import split
from motionsift.schema import NARROW_FEATURES, NARROW_LABELS
from motionsift.sources.batches import BatchStore
from motionsift.sources.model_store import load_model, save_model
from motionsift.sources.storage import cached, write_table
from motionsift.sources.versions import VersionStore
from motionsift.streaming.sinks import AppendTable

logger = logging.getLogger(__name__)

REFIT_AFTER = 100_000
MAX_EXAMPLES = 5_000_000

_EXAMPLE_SCHEMA = "is_live boolean, id bigint, features array<double>, activity int"


class Champion(NamedTuple):
    version: int
    model: Classifier


class RetrainingScorer(AppendTable):
    """Scores narrow messages with the current champion model while training challengers in the background.

    Every ``refit_after`` newly labelled messages are added to a training pool initialized from ``history``.
    The pool is capped at about ``max_examples`` rows by randomly downsampling older examples, so the cost of
    retraining does not grow over time. A challenger is trained on the pool, excluding a holdout of 15% of its
    streamed messages that no model is ever trained on. It is promoted if its holdout ROC AUC exceeds the champion's
    by more than ``min_gain``. Champions are saved in ``models``, and the pools and AUC metrics in ``trials``.

    A restart resumes with the latest champion and the labels collected since the last trial. Use as a context
    manager to wait for in-progress training on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        history: DataFrame,
        refit_after: int = REFIT_AFTER,
        min_gain: float = 0.0,
        settings: ForestSettings = BINARY_FOREST_SETTINGS,
        max_examples: int = MAX_EXAMPLES,
    ) -> None:
        super().__init__(spark, output_dir)
        self.refit_after = refit_after
        self.min_gain = min_gain
        self.settings = settings
        self.max_examples = max_examples
        self._labelled = BatchStore(
            spark, f"{output_dir}/labelled", schema=_EXAMPLE_SCHEMA
        )
        self._models = VersionStore(spark, f"{output_dir}/models")
        self._trials = VersionStore(spark, f"{output_dir}/trials")
        self._background = ThreadPoolExecutor(max_workers=1)
        self._refit: Future | None = None

        # A trial's version is the cumulative number of batches it covers.
        self._n_tried = self._trials.latest_number() or 0
        self._n_new_labels = self._labelled.read(self._n_tried).count()
        if self._n_tried:
            self._pool = spark.read.schema(_EXAMPLE_SCHEMA).parquet(
                f"{self._trials.find(self._n_tried)}/examples"
            )
        else:
            self._pool = self._thinned(
                _to_training_examples(history, "window_id", is_live=False),
                max_examples,
                0,
            )
        if self._models.latest() is None:
            self._promote(self._fit(self._pool))
        else:
            self.champion = Champion(
                self._models.latest_number(), load_model(spark, self._models.latest())
            )

    def __enter__(self) -> RetrainingScorer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._background.shutdown()

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return filter_scorable(decode_narrow(messages_df)).select(
            "message_id", "activity", "features"
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        version, model = self.champion
        with cached(batch_df) as readings_df:
            scored_df = model.score(readings_df).drop("raw_score")
            super().write(
                with_literal_column(scored_df, "model_version", version, "int"),
                batch_no,
            )
            if not self._labelled.holds(batch_no):
                labelled_df = _to_training_examples(
                    readings_df, "message_id", is_live=True
                )
                self._labelled.write(labelled_df, batch_no)
                self._n_new_labels += labelled_df.count()
        if self._refit is None or self._refit.done():
            self._refit_if_due(batch_no + 1)

    def await_refit(self) -> None:
        """Wait for any in-progress retraining, and re-raise its exception if it failed."""
        if self._refit is not None:
            self._refit.result()

    def finish(self) -> None:
        """Wait for in-progress retraining, then complete any retraining it deferred. Call after the stream stops."""
        self.await_refit()
        self._refit_if_due(self._labelled.count())
        self.await_refit()

    def _refit_if_due(self, n_batches: int) -> None:
        if self._n_new_labels >= max(self.refit_after, 1):
            self._n_new_labels = 0
            self._refit = self._background.submit(self._challenge, n_batches)
            self._refit.add_done_callback(_log_failure)

    def _thinned(
        self, examples_df: DataFrame, sample_size: int, trial_no: int
    ) -> DataFrame:
        """Return a seeded random sample of about ``sample_size`` examples, or all of them if within that size."""
        random_value = seeded_uniform(self.settings.seed + trial_no, "is_live", "id")
        return examples_df.where(random_value * examples_df.count() < sample_size)

    def _fit(self, training_df: DataFrame) -> Classifier:
        return TrainingSet.of(training_df, NARROW_FEATURES, "is_live", "id").fit_forest(
            self.settings
        )

    def _challenge(self, n_batches: int) -> None:
        new_df = self._thinned(
            self._labelled.read(self._n_tried, n_batches), self.max_examples, n_batches
        )
        retained_df = self._thinned(
            self._pool, self.max_examples - new_df.count(), n_batches
        )
        with self._trials.attempt(n_batches) as trial_dir:
            pool_df = write_table(
                retained_df.unionByName(new_df), f"{trial_dir}/examples"
            )
            # Split on the feature values so that a resent message lands in the same split as its original.
            training_df, validation_df = split(
                pool_df.where("is_live"), "features", seed=self.settings.seed
            )
            challenger = self._fit(pool_df.where("NOT is_live").union(training_df))
            models = {"champion": self.champion.model, "challenger": challenger}
            scores_df = union_with_source_name(
                {role: model.score(validation_df) for role, model in models.items()},
                "role",
            )
            auc_df = write_table(
                compute_roc_auc(with_score(scores_df), ["role"]), f"{trial_dir}/areas"
            )
            auc_by_role = {
                row.role: row.roc_auc
                for row in auc_df.where("roc_auc IS NOT NULL").collect()
            }
            logger.info("ROC areas on held-out messages: %s", auc_by_role)
            if (
                auc_by_role
                and auc_by_role["challenger"] > auc_by_role["champion"] + self.min_gain
            ):
                self._promote(challenger)
        self._pool, self._n_tried = pool_df, n_batches

    def _promote(self, model: Classifier) -> None:
        self._models.publish(partial(save_model, self.spark, model))
        self.champion = Champion(self._models.latest_number(), model)
        logger.info("model version %d is the champion", self.champion.version)


def _to_training_examples(
    readings_df: DataFrame, id_col: str, is_live: bool
) -> DataFrame:
    return filter_usable(readings_df, NARROW_LABELS).selectExpr(
        f"{is_live} AS is_live", f"{id_col} AS id", "features", "activity"
    )


def _log_failure(future: Future) -> None:
    if error := future.exception():
        logger.error("refitting failed; the champion stays", exc_info=error)
