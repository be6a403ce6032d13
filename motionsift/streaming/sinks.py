"""Durable, exactly-once streaming sinks backed by plain Parquet.

Append-only streams use Spark's built-in file sink. Streams that print, merge by key or read their
earlier output use ``foreachBatch``. Spark can replay a micro-batch after a crash, so each one is
committed under its batch number, and batches that are already committed are skipped.

A stream started with ``every``, such as "1 minute", triggers at that interval until it is stopped.
Otherwise it processes all available data and terminates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from motionsift.functions.expressions import sums
from motionsift.functions.sql import quoted
from motionsift.operators.columns import with_literal_column
from motionsift.session import configured
from motionsift.sources import storage
from motionsift.sources.batches import BatchStore
from motionsift.sources.versions import VersionStore

PRINTED_ROWS = 20
IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"


def _start_query(writer: DataStreamWriter, every: str | None) -> StreamingQuery:
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def print_batch(
    batch_df: DataFrame, batch_no: int, n_rows: int | None = PRINTED_ROWS
) -> None:
    """Print ``n_rows`` of a batch without truncation. If ``None``, print all rows, one partition at a time.

    Spark's console sink would collect the whole batch to the driver, even to print a few rows.
    """
    print(f"Batch {batch_no}")
    if n_rows is not None:
        batch_df.show(n_rows, truncate=False)
        return
    print("", *batch_df.columns, "", sep="|")
    columns_sql = ", ".join(
        f"coalesce(string({quoted(name)}), 'NULL')" for name in batch_df.columns
    )
    for (line,) in batch_df.selectExpr(
        f"concat_ws('|', '', {columns_sql}, '')"
    ).toLocalIterator():
        print(line)


def write_console(
    stream: DataFrame, every: str | None = None, n_rows: int | None = PRINTED_ROWS
) -> StreamingQuery:
    """Print each micro-batch of a stateless stream without persisting the output."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        partial(print_batch, n_rows=n_rows)
    )
    return _start_query(
        writer.option(
            "checkpointLocation", storage.new_temp_path(stream.sparkSession, "console")
        ),
        every,
    )


class Sink(ABC):
    """Base class for sinks that store output in ``<folder>/rows`` and the checkpoint in ``<folder>/progress``."""

    stream_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.rows_path = f"{folder}/rows"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream or streams into the stream to write."""
        return stream

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer that saves the prepared stream to ``rows_path``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> RunningJob:
        """Start the streaming query, resuming from the checkpoint if there is one."""
        checkpoint_path = f"{self.folder}/progress"
        if storage.exists(self.spark, self.rows_path) and not storage.exists(
            self.spark, checkpoint_path
        ):
            # Batch numbers would restart at 0, so new batches would be skipped as replays.
            raise FileExistsError(
                f"{self.folder} holds output but not its progress; use a new folder"
            )
        writer = self._writer(self.prepare(*streams)).option(
            "checkpointLocation", checkpoint_path
        )
        with configured(streams[0].sparkSession, self.stream_settings):
            return RunningJob(_start_query(writer, every), self)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the output."""
        return self.start(*streams).result()


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and its sink. As a context manager, it stops the query on exit."""

    query: StreamingQuery
    sink: Sink

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.query.stop()

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it failed."""
        self.query.awaitTermination()

    def result(self) -> DataFrame:
        self.wait()
        return self.sink.read()


class FileSink(Sink):
    """An append-only sink whose output any Spark job can read with ``spark.read.parquet``."""

    partition_by: tuple[str, ...] = ()
    _schema: StructType | None = None

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self._schema = stream.schema
        return (
            stream.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.rows_path)
        )

    def read(self) -> DataFrame:
        """Read the output. The writing process knows the schema even before any file exists; others infer it."""
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(self.rows_path)


class BatchSink(Sink):
    """A sink that writes each micro-batch through ``foreachBatch``."""

    output_mode = "append"

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode(self.output_mode).foreachBatch(self.write)


class AppendTable(BatchSink):
    """An append-only table. After writing a batch, it shows the ``printed`` columns of ``n_printed`` rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        printed: Sequence[str] = (),
        n_printed: int | None = PRINTED_ROWS,
    ) -> None:
        super().__init__(spark, folder)
        self.printed = printed
        self.n_printed = n_printed
        self._batches = BatchStore(spark, self.rows_path, combine=self._merge)

    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into the equivalent of a single batch."""
        return changes

    def holds(self, batch_no: int) -> bool:
        return self._batches.holds(batch_no)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.holds(batch_no):
            # Stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self._batches.write(batch_df, batch_no)
        if self.printed:
            stored_df = self._batches.read(batch_no, batch_no + 1)
            print_batch(
                stored_df.selectExpr(*map(quoted, self.printed)),
                batch_no,
                self.n_printed,
            )

    def read(self) -> DataFrame:
        return self._read(self._batches.folders())

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"no batch has been written to {self.folder} yet")
        df = self._batches.read_folders(paths)
        return self._merge(df) if len(paths) > 1 else df


def open_output(spark: SparkSession, folder: str) -> Sink:
    """Open append-only output as a ``FileSink`` or an ``AppendTable``, depending on which one wrote it."""
    file_sink = FileSink(spark, folder)
    return (
        file_sink
        if storage.exists(spark, f"{file_sink.rows_path}/_spark_metadata")
        else AppendTable(spark, folder)
    )


class KeyedTable(AppendTable):
    """A merge-on-read table whose batches contain changes to merge by key.

    Write cost depends on the size of the batch, not of the table, because readers do the merging.
    ``compact`` materializes the merged result and is safe to run while the stream is active.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        super().__init__(spark, folder)
        self.keys = keys
        self._snapshots = VersionStore(spark, f"{folder}/snapshots")

    @abstractmethod
    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into the equivalent of a single batch."""

    def _parts(self, end: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and the batches written after it."""
        last_compacted = self._snapshots.latest_number()
        if last_compacted is None:
            return self._batches.folders(0, end)
        return [
            self._snapshots.find(last_compacted),
            *self._batches.folders(last_compacted + 1, end),
        ]

    def read(self) -> DataFrame:
        return self._read(self._parts())

    def compact(self) -> None:
        """Write a merged snapshot so that readers can skip the batches written so far."""
        n_batches = self._batches.count()
        paths = self._parts(n_batches)
        if len(paths) > 1:
            self._snapshots.publish(self._read(paths).write.parquet, n_batches - 1)


class UpsertTable(KeyedTable):
    """A table in which a batch's rows for a key replace all earlier rows for that key. Keys must not be null."""

    output_mode = "update"

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        super().write(
            with_literal_column(batch_df, "batch_no", batch_no, "bigint"), batch_no
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        latest_batches = changes.groupBy(*self.keys).agg(
            F.max("batch_no").alias("batch_no")
        )
        return changes.join(
            latest_batches, [*self.keys, "batch_no"], "left_semi"
        ).select(changes.columns)

    def read(self) -> DataFrame:
        return super().read().drop("batch_no")


class SumTable(KeyedTable):
    """A table that sums a stream's non-key columns by key.

    Each batch stores its own partial sums. No state is kept between batches, so no watermark is
    needed and late rows are never dropped.
    """

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        super().write(self._merge(batch_df), batch_no)

    def _merge(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.keys).agg(
            *sums(name for name in changes.columns if name not in self.keys)
        )
