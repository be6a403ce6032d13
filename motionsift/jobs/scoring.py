"""Batch scoring jobs that write predictions for stored tables and recordings."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.expressions import to_utc_date
from motionsift.functions.sql import to_ddl
from motionsift.operators.columns import stack
from motionsift.operators.features import (
    OnInvalid,
    RowCount,
    assemble_features,
    filter_scorable,
)
from motionsift.operators.forests import Forest
from motionsift.operators.frame_features import FRAME_FEATURES, extract_frame_features
from motionsift.operators.samples import frames
from motionsift.sources import storage
from motionsift.sources.model_store import load_model
from motionsift.sources.versions import VersionStore

_PREDICTION_COLUMN_TYPES = {
    "window_id": "bigint",
    "recorded_day": "date",
    "model_name": "string",
    "probability_1": "double",
    "prediction": "int",
}


def score_table(
    df: DataFrame, model_path: str, output_path: str, on_invalid: OnInvalid = "skip"
) -> DataFrame:
    """Score a table of feature columns with a saved model, then write and return the predictions.

    Other columns are preserved. Unscorable rows are counted and dropped, or fail the job if ``on_invalid="error"``.
    """
    model = load_model(df.sparkSession, model_path)
    readings = filter_scorable(assemble_features(df, model.feature_names), on_invalid)
    predictions = storage.write_table(model.score(readings), output_path)
    n_rows = df.count()
    RowCount(n_rows, n_rows - predictions.count()).logged("the scored table")
    return predictions


def classify_recordings(
    samples: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Write the predicted activity for every frame of the recordings, using a model trained from samples."""
    return classify_frames(
        extract_frame_features(frames(samples)), model_path, output_path
    )


def classify_frames(
    readings: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Write the predicted activity for frames with precomputed features."""
    model = load_model(readings.sparkSession, model_path)
    return storage.write_table(
        model.score(model.inputs_of(readings, FRAME_FEATURES)).drop("raw_score"),
        output_path,
    )


class DailyPredictions:
    """A table of narrow predictions, partitioned by UTC day, that supports backfills.

    Each write adds a version containing only the days it scored, and reads take each partition from the
    latest version that contains it. Backfills are therefore atomic and never modify existing files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def score(self, readings: DataFrame, forest: Forest) -> None:
        """Score the valid readings and replace the partitions for the days they cover."""
        predictions = forest.score(filter_scorable(readings)).select(
            "window_id",
            to_utc_date("recorded_at").alias("recorded_day"),
            F.lit(forest.name).alias("model_name"),
            F.get("probability", 1).alias("probability_1"),
            "prediction",
        )
        self._versions.publish(
            storage.partitioned_writer(predictions, "recorded_day").parquet
        )

    def backfill(
        self, readings: DataFrame, forest: Forest, start_date: date, end_date: date
    ) -> None:
        """Score ``start_date`` through ``end_date``, inclusive. Plain timestamp bounds allow predicate pushdown."""
        start = datetime.combine(start_date, time.min, UTC)
        end = datetime.combine(end_date, time.max, UTC)
        self.score(readings.where(F.col("recorded_at").between(start, end)), forest)

    def read(self) -> DataFrame:
        dfs, seen_days = [], set()
        for version_dir in reversed(self._versions.committed().values()):
            days = set(
                storage.list_partition_values(self.spark, version_dir, "recorded_day")
            )
            reader = self.spark.read.schema(to_ddl(_PREDICTION_COLUMN_TYPES)).option(
                "basePath", version_dir
            )
            dfs.append(
                reader.parquet(
                    *(
                        f"{version_dir}/recorded_day={day}"
                        for day in sorted(days - seen_days)
                    )
                )
            )
            seen_days |= days
        if not dfs:
            raise FileNotFoundError(
                f"there is no prediction table at {self._versions.path}"
            )
        return stack(dfs).select(*_PREDICTION_COLUMN_TYPES)
