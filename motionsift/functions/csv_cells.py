"""Column expressions that split CSV text into lines and cells and parse the cells into typed values.

Spark's CSV reader applies one header to all files and reports neither line numbers nor cell
counts. Each uploaded file has its own header, and malformed lines must be traceable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionsift.functions.expressions import finite_or_null

# Quoting can only begin at the start of a cell; inside it, a doubled quote is an escaped quote.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+'

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?",
}

# Candidate types for schema inference, narrowest first. A column gets the first type whose bit is set for all its cells.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def _strip_bom(csv_text: Column) -> Column:
    return F.when(
        csv_text.startswith("\N{BYTE ORDER MARK}"), F.substr(csv_text, F.lit(2))
    ).otherwise(csv_text)


def lines(csv_text: Column) -> Column:
    return F.split(F.replace(_strip_bom(csv_text), F.lit("\r\n"), F.lit("\n")), "\n")


def extract_first_line(csv_text: Column) -> Column:
    return F.rtrim(F.substring_index(_strip_bom(csv_text), "\n", 1), F.lit("\r"))


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, f'^"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into cells, removing quotes but preserving whitespace."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})")
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(
        rf'^(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def _matches_type_pattern(cell: Column, data_type: str) -> Column:
    return cell.rlike(rf"^{_TYPE_PATTERNS[data_type]}\z")


def try_cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a trimmed cell to ``data_type``, returning null if it is empty or invalid.

    The format is validated first because Spark casts also accept values such as ``1d`` or a bare year.
    """
    if data_type == "string":
        return F.when(cell != "", cell)
    valid_cell = F.when(_matches_type_pattern(cell, data_type), cell)
    return (
        F.concat(valid_cell, F.lit("Z")) if data_type == "timestamp" else valid_cell
    ).try_cast(data_type)


def parse_finite_doubles(trimmed_cells: Column) -> Column:
    """Parse an array of cells as doubles, replacing invalid and non-finite values with null."""
    return F.transform(
        F.transform(trimmed_cells, lambda cell: try_cast_cell(cell, "double")),
        finite_or_null,
    )


def compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of the types compatible with a trimmed, non-empty cell. Aggregate masks with ``bit_and``."""
    double_mask = _TYPE_BITS["double"]
    bigint_mask = double_mask | _TYPE_BITS["bigint"]
    int_mask = bigint_mask | _TYPE_BITS["int"]
    bigint_value = cell.try_cast("bigint")
    range_mask = (
        F.when(bigint_value.isNull(), double_mask)
        .when(bigint_value.between(-(2**31), 2**31 - 1), int_mask)
        .otherwise(bigint_mask)
    )
    return (
        F.when(_matches_type_pattern(cell, "bigint"), range_mask)
        .when(_matches_type_pattern(cell, "double") | (cell == "NaN"), double_mask)
        .when(try_cast_cell(cell, "timestamp").isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def narrowest_type(mask: Column) -> Column:
    candidates = (
        F.when(mask.bitwiseAND(bit) > 0, data_type)
        for data_type, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))
