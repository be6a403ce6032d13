"""Assemble wide feature tables into model-ready readings, and validate and profile them."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionsift.functions.expressions import all_finite, is_in
from motionsift.functions.sql import quoted
from motionsift.operators.columns import (
    union_with_source_name,
    with_column_once,
    with_literal_column,
)

logger = logging.getLogger(__name__)

OnInvalid = Literal["skip", "error"]
_SMALL_ARRAY_THRESHOLD = 100


class RowCount(NamedTuple):
    n_rows: int
    n_skipped: int

    @property
    def n_usable(self) -> int:
        return self.n_rows - self.n_skipped

    def logged(self, source: str) -> RowCount:
        level = logging.WARNING if self.n_skipped else logging.INFO
        logger.log(
            level, "%s: %d of %d rows are unusable", source, self.n_skipped, self.n_rows
        )
        return self


def assemble_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single ``features`` array of doubles, in ``feature_names`` order.

    Column matching is case-insensitive. Values that cannot be cast to double become null elements.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [name for name in feature_names if name.lower() not in dtypes]:
        raise ValueError(
            f"the table lacks {len(missing)} of the features, first {missing[0]!r}"
        )
    elements_sql = ", ".join(
        (
            quoted(name)
            if dtypes[name.lower()] == "double"
            else f"try_cast({quoted(name)} AS double)"
        )
        for name in feature_names
    )
    features = F.expr(f"cast(array({elements_sql}) AS array<double>)")
    lowercase_names = {name.lower() for name in feature_names}
    feature_columns = [name for name in df.columns if name.lower() in lowercase_names]
    if len(feature_names) > _SMALL_ARRAY_THRESHOLD:
        return with_column_once(df, "features", features, drop=feature_columns)
    return df.withColumn("features", features).drop(*feature_columns)


def select_features(indices: Iterable[int]) -> Column:
    """Return an array of the ``features`` elements at the given zero-based indices."""
    return F.expr(f"array({', '.join(f'features[{index}]' for index in indices)})")


def match_feature_indices(
    header: Iterable[str], feature_names: Sequence[str]
) -> list[int]:
    """Return the index in ``feature_names`` of each header name, in header order.

    Matching is case-insensitive. Unknown names are skipped and duplicates keep their first occurrence.
    """
    index_by_name = {name.lower(): index for index, name in enumerate(feature_names)}
    return list(
        dict.fromkeys(
            index_by_name[name.lower()]
            for name in header
            if name.lower() in index_by_name
        )
    )


def is_scorable() -> Column:
    """Return a non-null boolean column that is true when all features are finite."""
    return all_finite("features")


def filter_scorable(readings: DataFrame, on_invalid: OnInvalid = "skip") -> DataFrame:
    """Return the readings whose features are all finite.

    With ``on_invalid="error"``, an invalid reading fails the job, and the error identifies it by its first column.
    """
    if on_invalid == "skip":
        return readings.where(is_scorable())
    if on_invalid == "error":
        template = "%s %s has a feature that is null, NaN or infinite"
        error_message = F.format_string(
            template, F.lit(readings.columns[0]), readings[0].cast("string")
        )
        return readings.where(
            F.when(is_scorable(), True).otherwise(F.raise_error(error_message))
        )
    raise ValueError(f"on_invalid must be 'skip' or 'error', not {on_invalid!r}")


def is_usable(labels: Sequence[int] | None) -> Column:
    """Return a non-null boolean column that checks for finite features and, if ``labels`` is given, a valid label."""
    return (
        is_scorable() if labels is None else is_in("activity", labels) & is_scorable()
    )


def filter_usable(readings: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Return the readings usable for training: those with finite features and a valid label."""
    return readings.where(is_usable(labels))


def skip_count_aggregates(labels: Sequence[int] | None = None) -> list[Column]:
    """Return aggregate expressions for the total and skipped row counts.

    Skipped rows are those dropped by ``filter_usable``, or by ``filter_scorable`` when ``labels`` is ``None``.
    """
    return [
        F.count("*").alias("n_rows"),
        F.count_if(~is_usable(labels)).alias("n_skipped"),
    ]


def count_skipped(
    readings: DataFrame, source: str, labels: Sequence[int] | None = None
) -> RowCount:
    """Compute, log and return the counts from ``skip_count_aggregates``."""
    return RowCount(*readings.select(*skip_count_aggregates(labels)).first()).logged(
        source
    )


def count_and_preview(df: DataFrame, key: str, limit: int = 3) -> DataFrame:
    """Return the ``limit`` rows with the smallest values of a unique key, adding the total row count as ``n_rows``.

    Only the key column is scanned in full; the other columns are read with predicate pushdown.
    """
    preview_keys = [row[key] for row in df.select(key).orderBy(key).take(limit)]
    return with_literal_column(
        df.where(F.col(key).isin(preview_keys)), "n_rows", df.count(), "bigint"
    )


def compute_label_distribution(
    tables: Mapping[str, tuple[DataFrame, Sequence[int]]],
) -> DataFrame:
    """Compute each table's label distribution, with counts of the rows that are invalid for training.

    ``tables`` maps each table name to its readings and valid labels.
    """
    flagged_dfs = {
        name: readings.select(
            "activity",
            "subject_id",
            is_in("activity", labels).alias("label_ok"),
            is_scorable().alias("features_ok"),
        )
        for name, (readings, labels) in tables.items()
    }
    return (
        union_with_source_name(flagged_dfs, "source_table")
        .groupBy("source_table", "activity", "label_ok")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("features_ok")).alias("n_bad_features"),
            F.count_distinct("subject_id").alias("n_subjects"),
        )
        .withColumn(
            "row_share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source_table")),
        )
    )
