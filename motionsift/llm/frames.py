"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.session import configured
from motionsift.sources.storage import materialize

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROWS_PER_BATCH = 1 << 16


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *extra_cols,
    )


def rename_columns_by_position(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` by position, to avoid collisions with intermediate columns.

    Restore the original names with ``.select(renamed.columns).toDF(*docs.columns)``.
    """
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return (
        F.struct("doc_id", F.xxhash64(F.col("text").cast("string")))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, allowing Spark to clean up upstream shuffle files.

    The stored data survives executor loss. Materializing an aggregate before joining it back to its source rows also
    lets adaptive query execution (AQE) split skewed partitions, which it skips for a side that ends in an aggregation.
    """
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], id_cols: list[str]
) -> DataFrame:
    """Left-join ``rows``, which may be arbitrarily skewed, to a lookup table that is unique on ``join_keys``.

    Rows are salted by a hash of ``id_cols``, and each lookup row is replicated only for the salts its key uses.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(*id_cols), F.lit(get_shuffle_partitions(rows)))
    )
    salted_lookup = salted.select(*join_keys, "salt").distinct().join(lookup, join_keys)
    return salted.join(salted_lookup, [*join_keys, "salt"], "left").drop("salt")


def filter_most_frequent(counts: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest positive counts.

    The cutoff comes from a histogram of at most 512 bins, which avoids sorting the rows or moving them to one task.
    """
    log_bin = F.floor(8 * F.log2(count_col))
    cumulative_rows = 0
    for bin_id, n_rows in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return counts.where(log_bin > bin_id)
    return counts


def preaggregate_by_key(
    tables: Iterable[pa.Table], key: str, max_rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by ``key`` within a task before a shuffle, buffering up to about ``max_rows`` rows."""

    def sum_by_key(chunks: list[pa.Table]) -> pa.Table:
        names = chunks[0].column_names
        groups = pa.concat_tables(chunks).group_by(key, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in names[1:]]).rename_columns(
            names
        )
        # Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return sums

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > max_rows:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > max_rows * 2 // 3:
                yield from buffer.pop().to_batches(_ROWS_PER_BATCH)
    if buffer:
        yield from sum_by_key(buffer).to_batches(_ROWS_PER_BATCH)
