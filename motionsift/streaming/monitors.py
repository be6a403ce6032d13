"""Streaming metrics for subjects, models and topics.

Each monitor is a table that defines how its rows are derived from a message stream. Monitors that
aggregate by broker time keep a few state rows per day and never drop late data. Set a ``watermark``
to evict that state if the source is known to deliver messages in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.expressions import to_utc_date
from motionsift.functions.json_fields import is_finite_number, parse_top_level_entries
from motionsift.operators.columns import create_dataframe_from_columns, with_column_once
from motionsift.operators.decode import decode_narrow
from motionsift.operators.forests import Forest
from motionsift.operators.metrics import accuracy_aggregate
from motionsift.streaming.scoring import (
    delay_seconds,
    has_subject_and_plausible_time,
    is_timely,
    score_narrow_messages,
)
from motionsift.streaming.sinks import SumTable, UpsertTable

LATE_AFTER_SECONDS = 600


def with_arrival_watermark(df: DataFrame, watermark: str | None) -> DataFrame:
    return df.withWatermark("arrived_at", watermark) if watermark else df


class ActivityPerMinute(SumTable):
    """Predicted movement per subject, aggregated by event-time minute."""

    def __init__(self, spark: SparkSession, output_dir: str, forest: Forest) -> None:
        super().__init__(spark, output_dir, ["subject_id", "minute_start"])
        self.forest = forest

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return score_narrow_messages(messages_df, self.forest, is_timely()).selectExpr(
            "subject_id",
            "timestamp_seconds(floor(unix_seconds(tstamp) / 60) * 60) AS minute_start",
            "1L AS n_messages",
            "bigint(prediction = 1) AS n_moving",
            "probability[1] AS probability_sum",
        )

    def read(self) -> DataFrame:
        mean_expr = "probability_sum / n_messages AS mean_probability"
        return super().read().selectExpr("* EXCEPT (probability_sum)", mean_expr)


class CurrentActivity(UpsertTable):
    """Latest prediction per subject by event time, so a late message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, output_dir: str, forest: Forest) -> None:
        super().__init__(spark, output_dir, ["subject_id"])
        self.forest = forest

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        latest_record = F.max(
            F.struct(
                "tstamp",
                "message_id",
                F.get("probability", 1).alias("probability_1"),
                "prediction",
            )
        )
        return (
            score_narrow_messages(
                messages_df, self.forest, has_subject_and_plausible_time()
            )
            .groupBy("subject_id")
            .agg(latest_record.alias("newest"), F.count("*").alias("n_messages"))
            .select(
                "subject_id",
                "newest.message_id",
                "newest.tstamp",
                "newest.probability_1",
                "newest.prediction",
                "n_messages",
            )
        )


class SlidingAccuracy(UpsertTable):
    """A forest's confusion matrix and accuracy on labelled messages, in one-hour windows sliding every 15 minutes."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        forest: Forest,
        watermark: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir, ["window_start"])
        self.forest = forest
        self.watermark = watermark

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        predicted_positive = F.col("prediction") == 1
        actual_positive = F.col("activity") == 1
        return (
            with_arrival_watermark(
                score_narrow_messages(messages_df, self.forest, "activity IN (0, 1)"),
                self.watermark,
            )
            .groupBy(F.window("arrived_at", "1 hour", "15 minutes"))
            .agg(
                F.count_if(predicted_positive & actual_positive).alias(
                    "true_positives"
                ),
                F.count_if(predicted_positive & ~actual_positive).alias(
                    "false_positives"
                ),
                F.count_if(~predicted_positive & ~actual_positive).alias(
                    "true_negatives"
                ),
                F.count_if(~predicted_positive & actual_positive).alias(
                    "false_negatives"
                ),
                accuracy_aggregate(),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )


class DelayPercentiles(UpsertTable):
    """Daily device-to-broker latency percentiles and distinct subject counts, estimated with bounded-size sketches."""

    def __init__(
        self, spark: SparkSession, output_dir: str, watermark: str | None = None
    ) -> None:
        super().__init__(spark, output_dir, ["arrival_day"])
        self.watermark = watermark

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return (
            with_arrival_watermark(
                decode_narrow(messages_df).where("tstamp IS NOT NULL"), self.watermark
            )
            .groupBy(F.window("arrived_at", "24 hours"))
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if(delay_seconds() > LATE_AFTER_SECONDS).alias("n_late"),
                F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", 14)).alias(
                    "approx_subjects"
                ),
                F.percentile_approx(delay_seconds(), [0.5, 0.95, 0.99], 2000).alias(
                    "delays"
                ),
            )
            .withColumn("arrival_day", to_utc_date("window.start"))
            .selectExpr(
                "arrival_day",
                "n_messages",
                "n_late",
                "approx_subjects",
                "delays[0] AS delay_p50",
                "delays[1] AS delay_p95",
                "delays[2] AS delay_p99",
            )
        )


class FieldAudit(SumTable):
    """Counts how often each expected or unexpected key is present, null or numeric in a topic's JSON objects."""

    def __init__(
        self, spark: SparkSession, output_dir: str, names: Sequence[str]
    ) -> None:
        super().__init__(spark, output_dir, ["field_name"])
        self.names = names

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        # Append a null-key sentinel entry to each object, so that its count gives the total number of objects.
        sentinel_entry = F.expr(
            "named_struct('key', string(NULL), 'value', string(NULL))"
        )
        return (
            with_column_once(
                messages_df.select("payload"),
                "entries",
                parse_top_level_entries("payload"),
            )
            .select(F.inline(F.array_append("entries", sentinel_entry)))
            .select(
                F.col("key").alias("field_name"),
                F.lit(1).alias("n_present"),
                F.isnull("value").cast("int").alias("n_null"),
                is_finite_number(F.col("value")).cast("int").alias("n_numeric"),
            )
        )

    def read(self) -> DataFrame:
        counts_df = super().read()
        n_objects = (
            counts_df.where("field_name IS NULL").select(F.sum("n_present")).first()[0]
            or 0
        )
        expected_fields_df = create_dataframe_from_columns(
            self.spark,
            "field_name string, field_no int",
            self.names,
            range(1, len(self.names) + 1),
        )
        return (
            expected_fields_df.join(
                counts_df.where("field_name IS NOT NULL"), "field_name", "full"
            )
            .fillna(0, ["n_present", "n_null", "n_numeric"])
            .withColumn("n_absent", n_objects - F.col("n_present"))
            .select(
                "field_name", "field_no", "n_present", "n_absent", "n_null", "n_numeric"
            )
        )
