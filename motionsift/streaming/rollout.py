"""Roll out new forest models without restarting the stream."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.operators.columns import stack
from motionsift.operators.features import OnInvalid, count_skipped, filter_scorable
from motionsift.operators.forests import Forest
from motionsift.sources.storage import cached
from motionsift.sources.versions import VersionStore
from motionsift.streaming.sinks import AppendTable

_BEGINNING, _END = -(2**63), 2**63 - 1


class Release(NamedTuple):
    valid_from: int
    number: int
    forest: Forest


class ModelRegistry:
    """A directory of published forest models, each valid from a given broker timestamp.

    A message's model is selected by ``arrived_at`` rather than processing time, so a replay produces
    the same scores. Publish a model before its ``valid_from`` time, or batches processed in between will miss it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = VersionStore(spark, path)
        self._loaded: dict[int, Release] = {}

    def publish(
        self, nodes_df: DataFrame, model_name: str, valid_from: datetime | None = None
    ) -> None:
        """Publish a forest from a node table. Without ``valid_from``, it is valid for all timestamps.

        The forest is validated by loading it first, so that an invalid export never reaches a running scorer.
        """
        Forest.from_nodes(nodes_df, model_name)
        valid_from_micros = (
            F.lit(_BEGINNING)
            if valid_from is None
            else F.unix_micros(F.lit(valid_from))
        )
        release_df = nodes_df.where(F.col("model_name") == model_name).withColumn(
            "valid_from", valid_from_micros
        )
        self._versions.publish(release_df.write.parquet)

    def releases(self) -> list[Release]:
        """Return all published releases ordered by ``valid_from``. Raise ``FileNotFoundError`` if there are none."""
        for version, version_dir in self._versions.committed(
            after=max(self._loaded, default=-1)
        ).items():
            nodes_df = self.spark.read.parquet(version_dir)
            model_name, valid_from = nodes_df.select("model_name", "valid_from").first()
            self._loaded[version] = Release(
                valid_from, version, Forest.from_nodes(nodes_df, model_name)
            )
        if not self._loaded:
            raise FileNotFoundError(f"no model is published at {self._versions.path}")
        return sorted(self._loaded.values())

    def score(self, batch_df: DataFrame) -> DataFrame:
        """Score each reading with the forest valid at its arrival time, and record that forest in ``model_name``.

        The earliest release also scores readings that arrived before it became valid, so none are dropped.
        """
        releases = self.releases()
        validity_intervals = pairwise(
            [_BEGINNING, *(release.valid_from for release in releases[1:]), _END]
        )
        arrival = F.unix_micros("arrived_at")
        min_arrival, max_arrival = batch_df.select(
            F.zeroifnull(F.min(arrival)), F.zeroifnull(F.max(arrival))
        ).first()
        return stack(
            forest.score(
                batch_df.where((arrival >= start) & (arrival < end))
            ).withColumn("model_name", F.lit(forest.name))
            for (_, _, forest), (start, end) in zip(releases, validity_intervals)
            if start <= max_arrival and min_arrival < end
        )


class ServedPredictions(AppendTable):
    """Scores a stream of readings and stores the results, checking the registry for new releases on each batch."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        registry: ModelRegistry,
        on_invalid: OnInvalid = "skip",
    ) -> None:
        super().__init__(spark, output_dir)
        self.registry = registry
        self.on_invalid = on_invalid

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.holds(batch_no):
            return
        with cached(batch_df) as readings_df:
            count_skipped(readings_df, f"batch {batch_no}")
            super().write(
                self.registry.score(filter_scorable(readings_df, self.on_invalid)).drop(
                    "raw_score"
                ),
                batch_no,
            )
