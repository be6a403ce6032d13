"""Helpers for converting between named columns, structs and arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionsift.functions.sql import quoted


def flatten(df: DataFrame, struct: Column | str, drop: Sequence[str] = ()) -> DataFrame:
    """Append the fields of a struct as top-level columns, preserving their types.

    The struct is evaluated once per row. A plain projection would let the optimizer inline an
    expensive expression into every downstream filter and lambda that uses one of its fields.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in drop]
    return df.select(*passthrough_cols, F.inline(F.array(struct)))


def with_column_once(
    df: DataFrame, name: str, value: Column, drop: Sequence[str] = ()
) -> DataFrame:
    """Append an expensive column, using ``flatten`` to evaluate it only once per row."""
    return flatten(df, F.struct(value.alias(name)), drop)


def expand_array_column(
    df: DataFrame, array_col: str, names: Sequence[str]
) -> DataFrame:
    """Replace an array column with one column for each of ``names``, at the same position in the schema."""
    element_exprs = [
        f"{quoted(array_col)}[{idx}] AS {quoted(name)}"
        for idx, name in enumerate(names)
    ]
    columns = [quoted(name) for name in df.columns]
    col_idx = df.columns.index(array_col)
    return df.selectExpr(*columns[:col_idx], *element_exprs, *columns[col_idx + 1 :])


def with_literal_column(
    df: DataFrame, name: str, value: object, data_type: str
) -> DataFrame:
    """Add a literal column, possibly null, cast to ``data_type``."""
    return df.withColumn(name, F.lit(value).cast(data_type))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source_name(
    sources: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union the DataFrames, prepending a column with each row's source name."""
    return stack(
        df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()
    )


def create_dataframe_from_columns(
    spark: SparkSession, schema: str, *columns: Iterable
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as per-feature statistics, given one iterable per column."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([list(values) for values in columns], struct_type.names), struct_type
    )
