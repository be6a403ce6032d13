"""Parse and upsert uploaded CSV files. Each row's ``csv_text`` holds a whole file, including its header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions import csv_cells
from motionsift.functions.expressions import array_literal
from motionsift.operators.columns import expand_array_column, with_column_once
from motionsift.operators.features import is_scorable
from motionsift.schema import NARROW_FEATURES, NARROW_TABLE_SCHEMA, WideSchema

LINES_PER_BLOCK = 256
_MAX_FILES_FETCHED = 4096
LINE_ORDER = {"uploaded_at": "timestamp", "upload_id": "bigint", "line_no": "bigint"}


def _split_into_blocks(uploads: DataFrame) -> DataFrame:
    """Split files into blocks of data lines, repartitioning all but the first to parse large files in parallel.

    Each block includes its file's ``header`` and ``n_columns``. A file with no data lines yields one empty block.
    """
    files = with_column_once(
        uploads, "lines", csv_cells.lines(F.col("csv_text")), drop=["csv_text"]
    )
    starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(LINES_PER_BLOCK)
    )

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("first_line_no"),
            F.slice("lines", start, LINES_PER_BLOCK).alias("block"),
        )

    def explode_blocks(block_starts: Column) -> DataFrame:
        blocks = F.inline(F.transform(block_starts, build_block))
        return files.select("*", F.get("lines", 0).alias("header_line"), blocks).drop(
            "lines"
        )

    remaining_blocks = explode_blocks(F.array_remove(starts, 2)).repartition(
        "upload_id", "first_line_no"
    )
    all_blocks = (
        explode_blocks(F.array(F.lit(2)))
        .union(remaining_blocks)
        .withColumn("has_header", F.col("header_line") != "")
    )
    blocks_with_header = with_column_once(
        all_blocks,
        "header",
        csv_cells.split_cells(F.col("header_line")),
        drop=["header_line"],
    )
    return blocks_with_header.withColumn("n_columns", F.size("header"))


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Return one row per line or empty block, with its parsed ``cells`` and a ``well_shaped`` validity flag."""
    line = F.col("line")
    lines = blocks.select("*", F.posexplode_outer("block").alias("place", "line"))
    lines = lines.withColumn(
        "line_no", F.col("first_line_no").cast("bigint") + F.col("place")
    )
    return (
        with_column_once(
            lines,
            "cells",
            csv_cells.split_cells(line),
            drop=["block", "first_line_no", "place"],
        )
        .withColumn(
            "well_shaped",
            (F.size("cells") == F.col("n_columns"))
            & ~csv_cells.has_unclosed_quote(line),
        )
        .withColumn("cells", F.when(F.col("well_shaped"), F.col("cells")))
        .drop("n_columns")
    )


def _with_column_indices(blocks: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace ``header`` with ``places``, the zero-based index of each name's first match (out of range if missing).

    Most headers are already in the expected order, in which case the per-name lookup is skipped.
    """
    expected = array_literal((name.lower() for name in column_names), "string")
    actual = F.col("given")
    blocks = with_column_once(
        blocks, "given", F.transform("header", lambda name: F.lower(F.trim(name)))
    )
    matched_indices = F.transform(
        expected, lambda name: F.array_position(actual, name).cast("int") - 1
    )
    in_order = actual == F.slice(expected, 1, F.size(actual))
    indices = F.when(
        in_order, array_literal(range(len(column_names)), "int")
    ).otherwise(matched_indices)
    return with_column_once(
        blocks, "places", indices, drop=["header", "has_header", "given"]
    )


def _get_trimmed_cell(index: Column) -> Column:
    return F.trim(F.get("cells", index))


def parse_uploads(uploads: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse each non-empty data line into a row, matching ``column_types`` to the header by name.

    Double columns are packed into the ``features`` array. Each row also has ``line_no``, the raw ``line``
    and a ``well_shaped`` flag; when the flag is false, all parsed values are null.
    """
    feature_indices = array_literal(
        (
            index
            for index, dtype in enumerate(column_types.values())
            if dtype == "double"
        ),
        "int",
    )
    features = csv_cells.parse_finite_doubles(
        F.transform(
            feature_indices, lambda index: _get_trimmed_cell(F.get("places", index))
        )
    )
    non_feature_cols = {
        name: csv_cells.try_cast_cell(_get_trimmed_cell(F.get("places", index)), dtype)
        for index, (name, dtype) in enumerate(column_types.items())
        if dtype != "double"
    }
    lines = _explode_lines(
        _with_column_indices(_split_into_blocks(uploads), list(column_types))
    ).where("line != ''")
    lines = with_column_once(lines, "features", F.when(F.col("well_shaped"), features))
    return lines.withColumns(non_feature_cols).drop("places", "cells")


def _with_status(
    lines: DataFrame, feature_names: Sequence[str], key: str | None = None
) -> DataFrame:
    status = F.when(~F.col("well_shaped"), "bad_shape")
    if key:
        status = status.when(F.isnull(key), "no_id")
    status = status.when(~is_scorable(), "bad_feature").otherwise("ok")
    return expand_array_column(
        lines.withColumn("status", status).drop("well_shaped"),
        "features",
        feature_names,
    )


def parse_narrow_uploads(uploads: DataFrame) -> DataFrame:
    """Parse narrow uploads into the labelled table's columns, plus a ``status`` giving the reason a line is invalid."""
    return _with_status(
        parse_uploads(uploads, NARROW_TABLE_SCHEMA), NARROW_FEATURES, "window_id"
    )


def parse_wide_uploads(uploads: DataFrame, schema: WideSchema) -> DataFrame:
    """Parse wide uploads into the columns of ``schema``, plus a validation ``status``."""
    return _with_status(parse_uploads(uploads, schema.table_types()), schema.features)


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells, for each column of each file."""
    cell = F.col("cell")
    return (
        _explode_lines(
            _split_into_blocks(uploads.select("upload_id", "csv_text")).where(
                "has_header"
            )
        )
        .select(
            "upload_id", "cells", F.posexplode("header").alias("place", "column_name")
        )
        .withColumn("cell", _get_trimmed_cell(F.col("place")))
        .groupBy("upload_id", (F.col("place") + 1).alias("column_no"), "column_name")
        .agg(
            F.count_if(cell != "").alias("n_values"),
            F.bit_and(F.when(cell != "", csv_cells.compatible_type_mask(cell))).alias(
                "fits"
            ),
        )
        .withColumn("inferred_type", csv_cells.narrowest_type(F.col("fits")))
        .drop("fits")
    )


def get_latest_header(uploads: DataFrame) -> list[str]:
    """Return the column names of the latest non-empty file, or an empty list if there is none.

    Only the keys are scanned in full. Contents are fetched by key in growing batches until a non-empty file is found.
    """
    sort_cols = ("uploaded_at", "upload_id")
    all_keys = uploads.select(
        F.unix_micros("uploaded_at").alias("uploaded_at"), "upload_id"
    )
    remaining_keys, batch_size = all_keys, 1
    while keys := remaining_keys.orderBy(*sort_cols, ascending=False).take(batch_size):
        files = uploads.where(
            F.col("upload_id").isin([key.upload_id for key in keys])
            & (F.col("csv_text") != "")
        )
        headers = files.select(
            *sort_cols, csv_cells.extract_first_line(F.col("csv_text")).alias("line")
        )
        if (
            header_row := headers.orderBy(*sort_cols, ascending=False)
            .limit(1)
            .select(csv_cells.split_cells(F.col("line")))
            .first()
        ):
            return header_row[0]
        remaining_keys = all_keys.where(
            "(uploaded_at, upload_id) < ({}L, {}L)".format(*keys[-1])
        )
        batch_size = min(8 * batch_size, _MAX_FILES_FETCHED)
    return []


def get_latest_lines(
    lines: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping ``value_cols`` from each key's last line in the latest upload containing it."""
    latest = F.max_by(F.struct(*value_cols), F.struct(*LINE_ORDER))
    return lines.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``, adding an ``outcome`` of kept, updated or inserted.

    Unlike a full outer join, this avoids shuffling the target's value columns whenever the
    update keys are small enough for Spark to broadcast.
    """
    unchanged = target.join(updates.select(key), key, "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    upserted = updates.join(target.selectExpr(key, "'updated' AS outcome"), key, "left")
    return unchanged.unionByName(upserted.fillna({"outcome": "inserted"}))
