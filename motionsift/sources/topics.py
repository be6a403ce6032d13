"""Streaming sources. Every message topic uses ``schema.MESSAGE_SCHEMA``, regardless of its source."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from motionsift.functions.sql import to_ddl
from motionsift.schema import MESSAGE_SCHEMA
from motionsift.sources import storage

# Limit the micro-batch size when processing a backlog, so that little work is lost in a crash and a
# cached batch fits on the cluster.
BATCH_BYTES_PER_CORE = 256 << 20
BATCH_RECORDS_PER_CORE = 250_000

_KAFKA_SCHEME = "kafka://"
_MAX_TOPIC_PARTITIONS = 65_536


def build_kafka_options(
    source: str, n_cores: int, batch_size: int | None = None
) -> dict[str, str]:
    """The options of Spark's Kafka source for ``kafka://host:port/topic?option=value&...``.

    A new subscription starts at the latest offsets, and a restarted one at its stored progress.
    Records are keyed by wearer, so one partition can be far busier than the others; ``minPartitions``
    has Spark share its offsets among several tasks.
    """
    address, _, query_string = source.removeprefix(_KAFKA_SCHEME).partition("?")
    servers, _, topic = address.partition("/")
    if not servers or not topic:
        raise ValueError(
            f"expected {_KAFKA_SCHEME}host:port/topic, got {_KAFKA_SCHEME}{address}"
        )
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "minPartitions": str(n_cores),
        "maxOffsetsPerTrigger": str(batch_size or n_cores * BATCH_RECORDS_PER_CORE),
    }
    return defaults | dict(parse_qsl(query_string))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are derived from offset and partition, so they are stable on replay."""
    return records_df.selectExpr(
        f"`offset` * {_MAX_TOPIC_PARTITIONS} + `partition` AS message_id",
        "try_cast(string(`key`) AS bigint) AS subject_id",
        "`timestamp` AS arrived_at",
        "`value` AS payload",
    )


def subscribe(
    spark: SparkSession, source: str, batch_size: int | None = None
) -> DataFrame:
    """Stream a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""
    options = build_kafka_options(
        source, spark.sparkContext.defaultParallelism, batch_size
    )
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] = MESSAGE_SCHEMA,
    batch_size: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, up to ``batch_size`` files per trigger."""
    reader = spark.readStream.schema(to_ddl(types))
    if batch_size:
        reader = reader.option("maxFilesPerTrigger", batch_size)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
        )
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def open_topic(
    spark: SparkSession, source: str, batch_size: int | None = None
) -> DataFrame:
    """Stream the messages of ``kafka://host:port/topic`` or of a Parquet path."""
    if source.startswith(_KAFKA_SCHEME):
        return subscribe(spark, source, batch_size)
    return read_parquet_stream(spark, source, batch_size=batch_size)
