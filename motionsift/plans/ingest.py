"""Plans that parse uploaded files and stored messages into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionsift.functions.sql import quoted
from motionsift.jobs import ingest
from motionsift.operators.columns import union_with_source_name, expand_array_column
from motionsift.operators.decode import decode_narrow
from motionsift.operators.features import assemble_features
from motionsift.operators.uploads import infer_column_types
from motionsift.plans.inputs import wide_schema
from motionsift.schema import NARROW_FEATURES, NARROW_TABLE_SCHEMA
from motionsift.sources.storage import new_temp_path
from motionsift.sources.tables import read_table

_LINE_COLUMNS = ("upload_id", "line_no", "status")


def accel_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the narrow CSV files into a typed table and a quarantine table, and return the lines from both."""
    uploads = read_table(spark, data_dir, "accel_uploads", spread=True)
    load_result = ingest.load_narrow_uploads(uploads, new_temp_path(spark, "load"))
    return load_result.lines.selectExpr(*_LINE_COLUMNS, *NARROW_TABLE_SCHEMA)


def wide_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide CSV files into a typed table and a quarantine table, and return the lines from both."""
    schema = wide_schema(spark, data_dir)
    uploads = read_table(spark, data_dir, "wide_uploads", spread=True)
    load_result = ingest.load_wide_uploads(
        uploads, schema, new_temp_path(spark, "load")
    )
    return assemble_features(load_result.lines, schema.features).selectExpr(
        *_LINE_COLUMNS,
        "if(status = 'bad_shape', NULL, features) AS features",
        f"{quoted(schema.subject)} AS subject",
        f"{quoted(schema.label)} AS activity",
        f"{quoted(schema.label_text)} AS activity_name",
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every uploaded file to identify non-numeric columns."""
    tables = ("accel_uploads", "wide_uploads")
    types = {
        table: infer_column_types(read_table(spark, data_dir, table, spread=True))
        for table in tables
    }
    return union_with_source_name(types, "source_table")


def accel_upload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded windows into a stored copy of the labelled table and return the result."""
    history = ingest.HistoryTable(spark, new_temp_path(spark, "history"))
    history.store(read_table(spark, data_dir, "accel_windows"))
    history.merge(read_table(spark, data_dir, "accel_uploads", spread=True))
    return history.read()


def accel_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each narrow message into flat, typed columns named to match the labelled table."""
    decoded = decode_narrow(read_table(spark, data_dir, "accel_messages", spread=True))
    return expand_array_column(
        decoded.select("message_id", "features", "activity", "tstamp"),
        "features",
        NARROW_FEATURES,
    )
