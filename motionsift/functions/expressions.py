"""Column expressions shared across operators."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build a constant array without precision loss. A single JSON literal keeps planning fast for long arrays."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_in(value: ColumnOrName, choices: Iterable[int]) -> Column:
    """Return whether ``value`` is in ``choices``; false for null."""
    return F.coalesce(_to_column(value).isin(*choices), F.lit(False))


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is finite; null for null. NaN returns false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), _to_column(value))


def all_finite(values: ColumnOrName) -> Column:
    """Return whether an array contains only finite numbers; never null.

    Unlike ``forall``, the functions used here support codegen. ``array_contains`` returns null instead
    of false when the array has a null element.
    """
    return F.coalesce(
        ~F.array_contains(values, -math.inf) & (F.array_max(values) < math.inf),
        F.lit(False),
    )


def index_of_max(values: ColumnOrName) -> Column:
    """Return the zero-based argmax of an array, breaking ties by lowest index."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def floor_div(value: ColumnOrName, divisor: int | Column) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    value = _to_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity. Exact over the full 64-bit range."""
    value = _to_column(value)
    return F.call_function("div", value, F.lit(divisor)) + (value % divisor > 0).cast(
        "int"
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def seeded_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return a 64-bit hash of the seed and keys that is deterministic across partitionings and task retries."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *keys)


def seeded_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Map ``seeded_hash`` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / 2.0**53


def sums(column_names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    return F.sum(F.when(condition, _to_column(value)).otherwise(0))


def value_if(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate to the matching row's value, or null if none matches. Assumes multiple matches are duplicates."""
    return F.max(F.when(condition, _to_column(value)))
