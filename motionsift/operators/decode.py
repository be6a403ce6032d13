"""Decode JSON messages into typed columns, without a shuffle, in both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from motionsift.functions.json_fields import parse_typed_fields
from motionsift.functions.sql import quoted
from motionsift.operators.columns import flatten, expand_array_column
from motionsift.schema import NARROW_PAYLOAD_SCHEMA, WideSchema


def decode_json(messages: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Parse ``payload`` and append one typed column per key in ``field_types``, ignoring unknown keys.

    Supported types are double, int, bigint, timestamp and string. Missing or mistyped fields are null.
    If the payload is not a single JSON object, all fields are null.
    """
    decoded = flatten(messages, parse_typed_fields("payload", field_types)).drop(
        "is_object"
    )
    return expand_array_column(
        decoded,
        "numbers",
        [name for name, dtype in field_types.items() if dtype == "double"],
    )


def decode_narrow(messages: DataFrame) -> DataFrame:
    """Decode narrow messages into readings, appending ``is_object``, ``features``, ``activity`` and ``tstamp``."""
    decoded = flatten(messages, parse_typed_fields("payload", NARROW_PAYLOAD_SCHEMA))
    return decoded.withColumnsRenamed({"numbers": "features", "timestamp": "tstamp"})


def decode_wide(messages: DataFrame, schema: WideSchema) -> DataFrame:
    """Decode wide messages into readings, appending ``features``, ``subject``, ``activity`` and ``activity_name``."""
    n_features = len(schema.features)
    return flatten(
        messages, parse_typed_fields("payload", schema.payload_types())
    ).selectExpr(
        *map(quoted, messages.columns),
        f"slice(numbers, 1, {n_features}) AS features",
        f"numbers[{n_features}] AS subject",
        f"numbers[{n_features + 1}] AS activity",
        f"{quoted(schema.label_text)} AS activity_name",
    )
