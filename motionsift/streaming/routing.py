"""Sinks for a narrow topic: a quarantine for invalid messages and a deduplicated archive of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.expressions import to_utc_date
from motionsift.functions.sql import to_ddl
from motionsift.operators.columns import expand_array_column
from motionsift.operators.decode import decode_narrow
from motionsift.operators.features import is_scorable, filter_scorable
from motionsift.schema import NARROW_FEATURES
from motionsift.sources import storage
from motionsift.sources.batches import BatchStore
from motionsift.streaming.sinks import BatchSink, FileSink

# Fingerprints are bucketed by event date (wrapping after almost three years), or by hash if the event time is null.
_DAY_SHELVES, _HASH_SHELVES = 1024, 64

_SEEN_SCHEMA = "fingerprint binary, arrived_at timestamp, message_id bigint, shelf int"
_ARCHIVE_SCHEMA = {
    "message_id": "bigint",
    "subject_id": "bigint",
    "arrived_at": "timestamp",
    **dict.fromkeys(NARROW_FEATURES, "double"),
    "activity": "int",
    "tstamp": "timestamp",
    "fingerprint": "binary",
    "displaces": "bigint",
    "arrival_day": "date",
}


class Quarantine(FileSink):
    """Routes each narrow message to ``accepted`` (decoded) or ``rejected`` (with its raw payload and a reason).

    Both are partitions of the same table, so each batch is written in a single pass and a single commit.
    """

    partition_by = ("part",)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        rejection_reason = (
            F.when(F.col("payload_bytes") == 0, "empty")
            .when(~F.col("is_object"), "malformed")
            .when(~is_scorable(), "bad_feature")
        )
        first_null_position = F.array_position(
            F.transform("features", lambda value: value.isNull()), True
        ).cast("int")
        is_rejected = F.isnotnull("reason")
        routed_df = (
            decode_narrow(messages_df)
            .withColumn(
                "payload_bytes", F.zeroifnull(F.length("payload")).cast("bigint")
            )
            .withColumn("reason", rejection_reason)
            .withColumn(
                "first_bad_feature",
                F.when(F.col("reason") == "bad_feature", first_null_position),
            )
            .withColumn("payload", F.when(is_rejected, F.col("payload")))
            .withColumn("part", F.when(is_rejected, "rejected").otherwise("accepted"))
            .drop("is_object")
        )
        return expand_array_column(routed_df, "features", NARROW_FEATURES)

    def accepted(self) -> DataFrame:
        return (
            super()
            .read()
            .where("part = 'accepted'")
            .drop("part", "reason", "first_bad_feature", "payload")
        )

    def read(self) -> DataFrame:
        """Return the rejected messages, including any values that could be decoded."""
        return super().read().where("part = 'rejected'").drop("part")


class Archive(BatchSink):
    """Stores the earliest narrow message for each reading, partitioned by arrival date.

    Duplicates can arrive arbitrarily late, so the fingerprint of every archived message is retained. A duplicate has
    the same event time as its original, so a batch scans only its own event dates' buckets, however old the archive is.

    If the source delivers out of arrival order, an earlier message can supersede an archived one. The new row records
    the superseded message ID in ``displaces``, so both changes are committed atomically with the batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._readings = BatchStore(
            spark, self.rows_path, "arrival_day", to_ddl(_ARCHIVE_SCHEMA)
        )
        self._seen = BatchStore(spark, f"{output_dir}/seen", "shelf", _SEEN_SCHEMA)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self._readings.holds(batch_no):
            with storage.cached(
                _deduplicate_messages(filter_scorable(decode_narrow(batch_df)))
            ) as deduped_df:
                self._readings.write(
                    self._worth_keeping(deduped_df, batch_no).select(*_ARCHIVE_SCHEMA),
                    batch_no,
                )
        if not self._seen.holds(batch_no):
            archived_df = self._readings.read(batch_no, batch_no + 1)
            self._seen.write(
                archived_df.select(
                    "fingerprint", "arrived_at", "message_id", _fingerprint_bucket()
                ),
                batch_no,
            )

    def read(self) -> DataFrame:
        readings_df = self._readings.read()
        superseded_df = readings_df.where("displaces IS NOT NULL").selectExpr(
            "displaces AS message_id"
        )
        return readings_df.drop("fingerprint", "displaces").join(
            superseded_df, "message_id", "left_anti"
        )

    def possible_copies(self, readings_df: DataFrame, batch_no: int) -> DataFrame:
        """Return candidate duplicates: fingerprints written to these readings' buckets before ``batch_no``."""
        buckets = [
            row.shelf
            for row in readings_df.select(_fingerprint_bucket()).distinct().collect()
        ]
        return self._seen.read(end=batch_no, only=buckets)

    def _worth_keeping(self, deduped_df: DataFrame, batch_no: int) -> DataFrame:
        arrival_key = F.struct("arrived_at", "message_id")
        archived_key = F.col("held")
        duplicates_df = self.possible_copies(deduped_df, batch_no).join(
            deduped_df, "fingerprint", "left_semi"
        )
        joined_df = deduped_df.join(
            duplicates_df.groupBy("fingerprint").agg(F.min(arrival_key).alias("held")),
            "fingerprint",
            "left",
        )
        return joined_df.where(
            archived_key.isNull() | (arrival_key < archived_key)
        ).withColumn("displaces", archived_key["message_id"])


def _fingerprint_bucket() -> Column:
    day_bucket = F.pmod(F.unix_date(to_utc_date("tstamp")), _DAY_SHELVES)
    return F.coalesce(
        day_bucket, F.pmod(F.hash("fingerprint"), _HASH_SHELVES) + _DAY_SHELVES
    ).alias("shelf")


def _deduplicate_messages(readings_df: DataFrame) -> DataFrame:
    """Deduplicate messages by subject and payload bytes, keeping the earliest arrival."""
    subject_prefix = F.concat_ws("", "subject_id", F.lit(":")).cast("binary")
    fingerprint = F.unhex(F.sha2(F.concat(subject_prefix, "payload"), 256))
    earliest_record = F.min(
        F.struct(
            "arrived_at", "message_id", "subject_id", "features", "activity", "tstamp"
        )
    )
    deduped_df = (
        readings_df.groupBy(fingerprint.alias("fingerprint"))
        .agg(earliest_record.alias("earliest"))
        .select("fingerprint", "earliest.*")
        .withColumn("arrival_day", to_utc_date("arrived_at"))
    )
    return expand_array_column(deduped_df, "features", NARROW_FEATURES)
