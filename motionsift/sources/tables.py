"""Schemas and readers for the tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionsift.functions.sql import to_ddl
from motionsift.schema import (
    MESSAGE_SCHEMA,
    NARROW_TABLE_SCHEMA,
    SAMPLE_SCHEMA,
    WIDE_FEATURES,
    WideSchema,
)
from motionsift.sources.topics import read_parquet_stream

_UPLOAD_SCHEMA = {
    "upload_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp",
    "csv_text": "string",
}
_WIDE_TABLE_SCHEMA = {
    "row_id": "bigint",
    "subject_id": "bigint",
    "activity": "int",
    "activity_name": "string",
    **dict.fromkeys(WIDE_FEATURES, "double"),
}

TABLE_SCHEMAS = {
    "accel_windows": NARROW_TABLE_SCHEMA,
    "accel_uploads": _UPLOAD_SCHEMA,
    "accel_messages": MESSAGE_SCHEMA,
    "wide_fields": {"field_name": "string", "field_no": "bigint"},
    "wide_recipes": {
        "field_no": "bigint",
        "low_value": "double",
        "high_value": "double",
    },
    "wide_train": _WIDE_TABLE_SCHEMA,
    "wide_test": _WIDE_TABLE_SCHEMA,
    "wide_uploads": _UPLOAD_SCHEMA,
    "wide_messages": MESSAGE_SCHEMA,
    "forest_nodes": {
        "model_name": "string",
        "tree_no": "bigint",
        "node_no": "bigint",
        "feature_no": "bigint",
        "split_value": "double",
        "left_no": "bigint",
        "right_no": "bigint",
        "train_rows": "bigint",
        "class_shares": "array<double>",
    },
    "score_log": {
        "reading_id": "bigint",
        "model_name": "string",
        "subject_id": "bigint",
        "recorded_at": "timestamp",
        "activity": "int",
        "probability": "array<double>",
        "prediction": "int",
    },
    "sensor_samples": SAMPLE_SCHEMA,
    "activity_spans": {
        "span_id": "bigint",
        "recording_id": "bigint",
        "first_sample": "bigint",
        "last_sample": "bigint",
        "activity": "int",
        "annotated_at": "timestamp",
    },
}

MAX_WIDE_FIELDS = 100_000

# Session config for tables with fewer row groups than there are cores: the number of partitions to repartition
# into before expensive per-row processing. If unset, the input partitioning is preserved.
REPARTITION_CONF_KEY = "spark.motionsift.spreadPartitions"


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def repartition_if_configured(df: DataFrame) -> DataFrame:
    """Repartition by the first column if ``REPARTITION_CONF_KEY`` is set in the session."""
    n_partitions = df.sparkSession.conf.get(REPARTITION_CONF_KEY, None)
    return df.repartition(int(n_partitions), df.columns[0]) if n_partitions else df


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet files using the schema of the given table."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a stored table. Set ``spread`` to apply ``REPARTITION_CONF_KEY`` to a table that has a row key."""
    df = read_with_table_schema(spark, table_path(data_dir, table_name), table_name)
    return repartition_if_configured(df) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = True
) -> DataFrame:
    """Read a stored table as a stream."""
    df = read_parquet_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
    return repartition_if_configured(df) if spread else df


def read_wide_schema(spark: SparkSession, path: str) -> WideSchema:
    """Read field names from a ``.parquet`` table like ``wide_fields``, or from a text file with one name per line."""
    if is_parquet(path):
        fields_df = read_with_table_schema(spark, path, "wide_fields")
    else:
        text_df = spark.read.text(path, wholetext=True)
        fields_df = text_df.selectExpr(
            r"posexplode(split(value, r'\r?\n')) AS (field_no, field_name)"
        )
        fields_df = fields_df.where("field_name != ''")
    rows = fields_df.select("field_no", "field_name").take(MAX_WIDE_FIELDS + 1)
    if len(rows) > MAX_WIDE_FIELDS:
        raise ValueError(f"{path} lists more than {MAX_WIDE_FIELDS} fields")
    return WideSchema(tuple(name for _, name in sorted(rows)))
