"""Expressions that parse typed fields from untrusted JSON payloads.

A payload is valid only if it is exactly one UTF-8 JSON object. A field with the wrong JSON type
becomes null without affecting other fields, and duplicate keys resolve to the last value.

``from_json`` handles nearly all of this in one pass. It flags the rare payloads that have a type
mismatch or exceed a parser limit, and only those are reparsed on a fallback path. The expressions
are built as SQL strings because they reference up to 564 fields by name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionsift.functions.expressions import is_finite
from motionsift.functions.json_limits import (
    SENTINEL_KEY,
    JSON_STRING_PATTERN,
    rewrite_within_limits,
)
from motionsift.functions.sql import to_ddl, let, quoted, text

_GENERIC_OBJECT_SCHEMA = "map<string, string>"
_JSON_NUMERIC_TYPES = "BIGINT|DECIMAL|DOUBLE"

# Field expressions use two bindings from ``parse_typed_fields``: ``parsed`` is the typed parse result,
# whose corrupt record column ``unread`` is set on any error, and ``record`` is the parsed object, or null.
_WELL_TYPED_CONDITION = "parsed.unread IS NULL OR record IS NULL"

_LOCAL_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

# Epoch second bounds for years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _decode_payload(payload: str) -> str:
    """Decode as UTF-8; null for invalid bytes or an unquoted infinity, which the parser would accept along with NaN."""
    json_expr = f"try_validate_utf8(string({payload}))"
    may_have_infinity = (
        f"contains(string({payload}), 'INF') OR contains(string({payload}), 'Infinity')"
    )
    return f"if(({may_have_infinity}) AND contains(regexp_replace({json_expr}, r'(?s){JSON_STRING_PATTERN}', ''), 'I'), NULL, {json_expr})"


def _parse_wrapped_json(
    json_expr: str, field_types: Mapping[str, str] | None = None
) -> str:
    """Parse JSON as the first item of a two-element array, using ``field_types`` or a generic map schema.

    ``from_json`` stops after one value, so on its own it would accept trailing content. The array and its
    second item are keyed by ``SENTINEL_KEY``, so a payload cannot escape the array or spoof that item.
    """
    document = f"""concat('{{"{SENTINEL_KEY}":[', {json_expr}, ',{{"{SENTINEL_KEY}":""}}]}}')"""
    element_schema = (
        _GENERIC_OBJECT_SCHEMA
        if field_types is None
        else f"struct<{to_ddl({**field_types, SENTINEL_KEY: 'string'})}>"
    )
    options = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'unread')"
    return f"from_json({document}, {text(f'{SENTINEL_KEY} array<{element_schema}>, unread string')}, {options})"


def _extract_single_object(parsed: str) -> str:
    items = f"{parsed}.{SENTINEL_KEY}"
    return f"if(size({items}) = 2 AND {items}[1].{SENTINEL_KEY} IS NOT NULL, {items}[0], NULL)"


def _valid_json_or_null(json_expr: str) -> str:
    """Return the JSON text, or null on a syntax error. A typed parse can miss errors inside a mistyped value."""
    return let(
        "checked",
        json_expr,
        f"if({_parse_wrapped_json('checked')}.unread IS NULL, checked, NULL)",
    )


def _fields(record: str, names: Sequence[str]) -> str:
    return f"array({', '.join(f'{record}.{quoted(name)}' for name in names)})"


def _parse_as_variants(payload: str, names: Sequence[str]) -> str:
    """Reparse the fields as variants to preserve their JSON types.

    Only needed for objects with a type mismatch, where the typed parse would fall back to an
    earlier value of the same key, if there is one.
    """
    parsed = _parse_wrapped_json(payload, dict.fromkeys(names, "variant"))
    return let(
        "again",
        parsed,
        let("loose", _extract_single_object("again"), _fields("loose", names)),
    )


def _cast_variant(variant: str, json_types: str, data_type: str) -> str:
    return f"if(schema_of_variant({variant}) RLIKE '^({json_types})', try_cast({variant} AS {data_type}), NULL)"


def _parse_integer_field(payload: str, name: str, data_type: str) -> str:
    """Reparse one field, returning null unless it is an unquoted JSON integer with no fractional part."""
    return let(
        "item",
        f"{_parse_as_variants(payload, [name])}[0]",
        _cast_variant("item", "BIGINT", data_type),
    )


def _parse_timestamp_field(payload: str, name: str) -> str:
    """Parse a timestamp from an ISO 8601 string (UTC unless it has an offset) or integer epoch seconds.

    The field is read as a string, so a numeric value is reparsed if it may have been quoted.
    """
    field = f"record.{quoted(name)}"
    with_seconds = f"if(substr({field}, 17, 1) = ':', {field}, overlay({field} PLACING ':00' FROM 17 FOR 0))"
    maybe_quoted = rf"""contains({payload}, concat('"', {field}, '"')) OR contains({payload}, '\\')"""
    epoch_seconds = f"if({maybe_quoted}, {_parse_integer_field(payload, name, 'bigint')}, try_cast({field} AS bigint))"
    return rf"""CASE
        WHEN {field} RLIKE r'^{_LOCAL_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN try_cast({with_seconds} AS timestamp)
        WHEN {field} RLIKE r'^{_LOCAL_DATETIME_PATTERN}\z' THEN try_cast(concat({with_seconds}, 'Z') AS timestamp)
        WHEN try_cast({field} AS bigint) BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}
            THEN timestamp_seconds({epoch_seconds}) END"""


def _parse_double_fields(payload: str, names: Sequence[str]) -> str:
    if not names:
        return "cast(array() AS array<double>)"
    reparsed_values = f"transform({_parse_as_variants(payload, names)}, item -> {_cast_variant('item', _JSON_NUMERIC_TYPES, 'double')})"
    values = (
        f"if({_WELL_TYPED_CONDITION}, {_fields('record', names)}, {reparsed_values})"
    )
    return f"transform({values}, item -> if(abs(item) < double('inf'), item, NULL))"


def _parse_non_double_field(payload: str, name: str, data_type: str) -> str:
    field = f"record.{quoted(name)}"
    if data_type == "string":
        return field
    if data_type == "timestamp":
        return _parse_timestamp_field(payload, name)
    if data_type in ("int", "bigint"):
        return f"if({_WELL_TYPED_CONDITION}, {field}, {_parse_integer_field(payload, name, data_type)})"
    raise ValueError(f"JSON fields cannot be read as {data_type}")


def parse_typed_fields(payload: str, field_types: Mapping[str, str]) -> Column:
    """Parse a payload into a struct of ``is_object``, ``numbers`` and each non-double field.

    ``numbers`` holds the double fields in order, with null for any that is not a finite JSON number.
    Packing them into one array avoids codegen for hundreds of columns.
    """
    double_fields = _parse_double_fields(
        "source",
        [name for name, data_type in field_types.items() if data_type == "double"],
    )
    other_fields = [
        f"{text(name)}, {_parse_non_double_field('source', name, data_type)}"
        for name, data_type in field_types.items()
        if data_type != "double"
    ]
    fields = ", ".join(
        [
            "'is_object', record IS NOT NULL",
            f"'numbers', {double_fields}",
            *other_fields,
        ]
    )
    read_types = {
        name: "string" if data_type == "timestamp" else data_type
        for name, data_type in field_types.items()
    }
    fallback_json = f"coalesce({_valid_json_or_null('given')}, {_valid_json_or_null(rewrite_within_limits('given'))})"
    bindings = {
        "given": _decode_payload(payload),
        "quick": _parse_wrapped_json("given", read_types),
        "source": f"if(quick.unread IS NULL, given, {fallback_json})",
        "parsed": f"if(quick.unread IS NULL OR source = given, quick, {_parse_wrapped_json('source', read_types)})",
        "record": _extract_single_object("parsed"),
    }
    result = f"named_struct({fields})"
    for name, value in reversed(bindings.items()):
        result = let(name, value, result)
    return F.expr(result)


def parse_top_level_entries(payload: str) -> Column:
    """Return each distinct top-level key with its last value as a string, or null if the payload is not an object.

    Quoted values get a leading space to distinguish ``"1"`` from ``1``. A quote that follows
    a colon either opens a value or closes a string, so the added space changes nothing else.
    """

    def parse_entries(json_expr: str) -> str:
        marked_json = rf"""regexp_replace({json_expr}, r':\s*"', '$0 ')"""
        return let(
            "parsed",
            _parse_wrapped_json(marked_json),
            f"map_entries({_extract_single_object('parsed')})",
        )

    original_key = f"if(pair.key = '{SENTINEL_KEY}value', substr(moved[place - 1].value, 2), pair.key)"
    restored_entries = f"transform(moved, (pair, place) -> named_struct('key', {original_key}, 'value', pair.value))"
    fallback_entries = let(
        "moved",
        parse_entries(rewrite_within_limits("given")),
        f"filter({restored_entries}, pair -> pair.key != '{SENTINEL_KEY}key')",
    )
    entries = let(
        "given",
        _decode_payload(payload),
        f"coalesce({parse_entries('given')}, {fallback_entries})",
    )
    deduplicated_entries = """if(size(array_distinct(backwards)) = size(pairs), pairs,
        filter(pairs, (pair, place) -> array_position(backwards, pair.key) = size(pairs) - place))"""
    return F.expr(
        let(
            "pairs",
            entries,
            let("backwards", "reverse(pairs.key)", deduplicated_entries),
        )
    )


def is_finite_number(value: Column) -> Column:
    """Return whether a value from ``parse_top_level_entries`` is a finite, unquoted number."""
    return F.coalesce(
        is_finite(F.when(value.rlike("^[-0-9]"), value).try_cast("double")),
        F.lit(False),
    )
