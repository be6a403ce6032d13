"""Ingest uploaded files and raw recordings into training tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionsift.functions.sql import to_ddl
from motionsift.operators.columns import expand_array_column
from motionsift.operators.samples import WINDOW_SIZE, build_narrow_windows
from motionsift.operators.spans import with_span_activity
from motionsift.operators.uploads import (
    LINE_ORDER,
    get_latest_lines,
    parse_narrow_uploads,
    parse_wide_uploads,
    upsert,
)
from motionsift.operators.wide_features import (
    compute_feature_ranges,
    scale_features,
    extract_unscaled_wide_features,
)
from motionsift.schema import MOVING_LABELS, NARROW_TABLE_SCHEMA, WideSchema
from motionsift.sources.csv_files import write_csv
from motionsift.sources.storage import (
    glob_paths,
    materialize,
    write_partition_tables,
    write_table,
)
from motionsift.sources.versions import VersionStore


@dataclass(frozen=True)
class LoadResult:
    """The lines written by a load: valid, typed rows in ``part=accepted`` and the rest in ``part=quarantine``."""

    lines: DataFrame

    @classmethod
    def write(cls, lines: DataFrame, output_dir: str) -> LoadResult:
        routed = lines.selectExpr(
            "* EXCEPT (line)",
            "if(status = 'ok', NULL, line) AS line",
            "if(status = 'ok', 'accepted', 'quarantine') AS part",
        )
        return cls(write_partition_tables(routed, f"{output_dir}/lines", "part"))

    @property
    def accepted(self) -> DataFrame:
        return self.lines.where("part = 'accepted'").drop("part", "line")

    @property
    def quarantine(self) -> DataFrame:
        """Rejected lines with their source file, line number, raw text, status and any values that parsed."""
        return self.lines.where("part = 'quarantine'").drop("part")


def load_narrow_uploads(uploads: DataFrame, output_dir: str) -> LoadResult:
    """Write valid lines from narrow CSV files to a typed table and quarantine the rest."""
    return LoadResult.write(parse_narrow_uploads(uploads), output_dir)


def load_wide_uploads(
    uploads: DataFrame, schema: WideSchema, output_dir: str
) -> LoadResult:
    """Write valid lines from wide files to a typed table with a column named for each field; quarantine the rest."""
    return LoadResult.write(parse_wide_uploads(uploads, schema), output_dir)


class HistoryTable:
    """A merge-on-read table of labelled windows that accepts upserts from uploaded files.

    Updates are scattered across the table, so applying them in place would require a full rewrite
    each time. Instead, each merge commits its load separately, and the loads are applied to the base
    table at read time. ``compact`` persists the merged result; do not merge while it runs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = VersionStore(spark, path)

    def store(self, windows: DataFrame) -> None:
        """Publish ``windows`` as a new version of the table."""
        self._versions.publish(
            lambda path: windows.select(*NARROW_TABLE_SCHEMA).write.parquet(
                f"{path}/windows"
            )
        )

    def merge(self, uploads: DataFrame) -> LoadResult:
        """Upsert valid lines from narrow files by ``window_id`` and quarantine the rest.

        The most recently uploaded line takes precedence, regardless of merge order. A failed merge
        leaves the table unchanged.
        """
        with self._loads(self._current()).attempt() as load_dir:
            return load_narrow_uploads(uploads, load_dir)

    def read(self) -> DataFrame:
        """Read the table with each row's ``outcome`` since the last store or compaction: kept, updated or inserted."""
        return self._merged().drop(*LINE_ORDER)

    def compact(self) -> None:
        """Publish the merged table, retaining the ordering columns so older uploads cannot overwrite newer rows."""
        merged = self._merged().drop("outcome")
        self._versions.publish(lambda path: merged.write.parquet(f"{path}/windows"))

    def _merged(self) -> DataFrame:
        key, *value_cols = NARROW_TABLE_SCHEMA | LINE_ORDER
        version_dir = self._current()
        reader = self.spark.read.schema(to_ddl(NARROW_TABLE_SCHEMA | LINE_ORDER))
        loads = self._loads(version_dir).committed().values()
        accepted_paths = [
            path
            for load in loads
            for path in glob_paths(self.spark, f"{load}/lines/part=accepted")
        ]
        base = reader.parquet(f"{version_dir}/windows")
        line_order = F.struct(*LINE_ORDER)
        applied_order = base.where("upload_id IS NOT NULL").select(
            key, line_order.alias("applied")
        )
        changes = get_latest_lines(
            reader.parquet(*accepted_paths), key, value_cols
        ).join(applied_order, key, "left")
        return upsert(
            base,
            changes.where(F.isnull("applied") | (line_order > F.col("applied"))).drop(
                "applied"
            ),
            key,
        )

    def _current(self) -> str:
        version_dir = self._versions.latest()
        if version_dir is None:
            raise FileNotFoundError(
                f"there is no stored table at {self._versions.path}"
            )
        return version_dir

    def _loads(self, version_dir: str) -> VersionStore:
        return VersionStore(self.spark, f"{version_dir}/loads")


def export_windows(samples: DataFrame, spans: DataFrame, csv_path: str) -> DataFrame:
    """Split recordings into windows labelled moving or still, write them as a training CSV, and return them."""
    windows = with_span_activity(
        build_narrow_windows(samples), spans, WINDOW_SIZE, WINDOW_SIZE
    )
    is_moving = F.col("activity").isin(*MOVING_LABELS).cast("int")
    windows = materialize(windows.withColumn("activity", is_moving), "windows")
    write_csv(
        windows.selectExpr("xxhash64(recording_id, first_sample) AS window_id", "*"),
        csv_path,
    )
    return windows


def export_wide_rows(
    samples: DataFrame,
    schema: WideSchema,
    output_dir: str,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Write and return a table with one row of wide features per frame, using the column names in ``schema``.

    Features are min-max scaled to [-1, 1], and their ranges are saved alongside the rows. Pass the
    ``ranges`` from an earlier export to scale new recordings for a model trained on that export.
    """
    unscaled = materialize(extract_unscaled_wide_features(samples), "unscaled")
    ranges = write_table(
        compute_feature_ranges(unscaled) if ranges is None else ranges,
        f"{output_dir}/ranges",
    )
    scaled = expand_array_column(
        scale_features(unscaled, ranges), "features", schema.features
    )
    # Computed feature values rarely repeat, so dictionary encoding would only add overhead.
    scaled.write.option("parquet.enable.dictionary", "false").parquet(
        f"{output_dir}/rows"
    )
    return samples.sparkSession.read.schema(scaled.schema).parquet(f"{output_dir}/rows")
