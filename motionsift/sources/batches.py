"""Parquet storage for streaming micro-batches, with exactly-once commits and compaction of older batches."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motionsift.sources import storage
from motionsift.sources.versions import VersionStore

PACK_SIZES = (4096, 256, 16)


class BatchStore:
    """A store of micro-batches numbered consecutively from 0, optionally partitioned by one column.

    Whenever the batch count reaches a multiple of one of ``PACK_SIZES``, that many batches are also compacted into one
    directory (a pack) using ``combine``. Each row is therefore written at most four times, and a reader opens one
    directory per 4,096 batches plus at most 45 others. The writing process knows the ``schema`` even before any file
    exists; other processes infer it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: StructType | str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._partition_by = partition_by
        self._combine = combine
        self._singles = VersionStore(spark, path)
        self._packs = VersionStore(spark, f"{path}/_packs")
        self._names_in = lru_cache(maxsize=1 << 14)(partial(storage.names_in, spark))

    def holds(self, batch_no: int) -> bool:
        return self._singles.find(batch_no) is not None

    def count(self) -> int:
        """Return the number of batches, using binary search to avoid a directory listing."""
        upper = 1
        while self.holds(upper - 1):
            upper *= 2
        return bisect_left(
            range(upper),
            True,
            upper // 2,
            upper - 1,
            key=lambda batch_no: not self.holds(batch_no),
        )

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Commit a batch. If a crash prevents compaction, readers fall back to the uncompacted data."""
        self.schema = self.schema or rows.schema
        self._publish(self._singles, rows, batch_no)
        end = batch_no + 1
        if size := _get_compaction_size(end):
            self._publish(
                self._packs,
                self._combine(self.read(end - size, end)).hint("rebalance"),
                batch_no,
            )

    def folders(self, start: int = 0, end: int | None = None) -> list[str]:
        """Return the directories covering exactly the batches in ``[start, end)``, preferring compacted ones.

        If ``end`` is omitted, the range extends through the latest batch.
        """
        paths = []
        end = self.count() if end is None else end
        while end > start:
            size = _get_compaction_size(end)
            compacted_path = (
                self._packs.find(end - 1) if 0 < size <= end - start else None
            )
            paths.append(compacted_path or self._singles.find(end - 1))
            end -= size if compacted_path else 1
        return paths[::-1]

    def read(
        self,
        start: int = 0,
        end: int | None = None,
        only: Collection[object] | None = None,
    ) -> DataFrame:
        """Read the batches in ``[start, end)``, pruned to the partition values in ``only`` if given."""
        paths = self.folders(start, end)
        if only is not None:
            partition_dirs = {f"{self._partition_by}={value}" for value in only}
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self._names_in(path)
                if name in partition_dirs
            ]
        return self.read_folders(paths)

    def read_folders(self, paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
        return (reader.schema(self.schema) if self.schema else reader).parquet(*paths)

    def _publish(
        self, version_store: VersionStore, rows: DataFrame, batch_no: int
    ) -> None:
        writer = (
            storage.partitioned_writer(rows, self._partition_by)
            if self._partition_by
            else rows.write
        )
        version_store.publish(writer.parquet, batch_no)


def _get_compaction_size(end: int) -> int:
    """Return the number of batches in the compaction ending just before batch ``end``, or 0 if there is none."""
    return next((size for size in PACK_SIZES if end % size == 0), 0)
