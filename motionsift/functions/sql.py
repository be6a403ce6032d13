"""Helpers for rendering identifiers, literals and schemas as SQL strings.

Passing a 561-feature projection to Spark as SQL takes one JVM call per column, or a single call for
the whole projection. Building it from ``Column`` objects would take thousands.
"""

from __future__ import annotations

from collections.abc import Mapping


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, commas or brackets."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, using a lambda over a single-element array to evaluate it once."""
    return f"transform(array({value}), {name} -> {body})[0]"
