"""Read and write CSV tables whose files all have the same header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.sql import to_ddl, quoted

_CSV_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names, reading only the header line of one file."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files with a header. A header mismatch between files is an error.

    ``types`` maps column names (case-insensitive) to data types. Unlisted columns are read as strings, and values
    that cannot be parsed become null. If ``types`` is omitted, the schema is inferred, which costs an extra full scan.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema="false")
    if types is None:
        return reader.csv(path, inferSchema=True)
    types_by_name = {name.lower(): dtype for name, dtype in types.items()}
    schema = {
        name: types_by_name.get(name.lower(), "string")
        for name in read_header(spark, path)
    }
    return reader.schema(to_ddl(schema)).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that ``read_csv`` can read back.

    Line breaks in strings are replaced with spaces so that each record is a single line and large files stay splittable.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    single_line_df = df.withColumns(
        {name: F.translate(quoted(name), "\r\n", "  ") for name in string_cols}
    )
    single_line_df.write.options(
        **_CSV_OPTIONS, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)
