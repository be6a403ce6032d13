"""Shared storage helpers: temporary directories, intermediate tables and filesystem lookups.

Paths are resolved through the Hadoop FileSystem API, so HDFS and object stores behave like local directories.
This module never deletes data.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

logger = logging.getLogger(__name__)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


class StorageSize(NamedTuple):
    n_bytes: int
    n_files: int


def size(spark: SparkSession, path: str) -> StorageSize:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return StorageSize(summary.getLength(), summary.getFileCount())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/*")]


def list_partition_values(
    spark: SparkSession, table_path: str, column: str
) -> list[str]:
    """Return the partition values from a table's ``<column>=<value>`` directories without listing their files."""
    return [
        name.partition("=")[2]
        for name in names_in(spark, table_path)
        if name.startswith(f"{column}=")
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file and return its fully qualified path. Fails if the file exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file exists."""
    write_bytes(spark, path, b"")


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a directory and return whether it became ``target``. Only one concurrent writer can succeed.

    If the target already exists, the source is either moved inside it or left in place.
    """
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    return fs.rename(src_path, dst_path) and not exists(
        spark, f"{target}/{src_path.getName()}"
    )


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path inside the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="motionsift-"))
        root = sc.getCheckpointDir()
    temp_path = f"{root.rstrip('/')}/motionsift/{prefix}-{uuid.uuid4().hex}"
    logger.info("working in %s", temp_path)
    return temp_path


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer partitioned by ``columns``.

    Rebalancing avoids small files while still splitting large partitions across tasks.
    """
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if the path exists."""
    (partitioned_writer(df, partition_by) if partition_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partition_tables(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write one table per value of a low-cardinality ``column``, in a single pass and without a shuffle.

    The tables are the ``<column>=<value>`` partitions of the new ``path`` and are returned as a single DataFrame.
    """
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it is computed once and survives executor loss."""
    return write_table(df, new_temp_path(df.sparkSession, prefix), partition_by)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
