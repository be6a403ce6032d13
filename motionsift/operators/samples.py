"""Segmentation of raw recordings into windows, tiles and frames.

Rows are grouped by recording *and* ``sample_no`` range, so a recording that spans weeks is
distributed across as many tasks as it needs. Resent samples are deduplicated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionsift.functions.expressions import all_of, floor_div, is_finite, value_if
from motionsift.functions.sql import to_ddl
from motionsift.operators.columns import with_column_once
from motionsift.schema import CHANNELS, NARROW_FEATURES

SAMPLE_KEY = ("recording_id", "sample_no")
WINDOW_SIZE = len(NARROW_FEATURES)
FRAME_SIZE = 128
FRAME_STEP = 64
FRAME_OVERLAP = FRAME_SIZE - FRAME_STEP
TILE_SIZE = 32 * FRAME_STEP


def has_finite_channels(channels: Sequence[str]) -> Column:
    """Return whether all of a sample's readings in ``channels`` are finite."""
    return all_of(map(is_finite, channels))


def build_narrow_windows(samples: DataFrame) -> DataFrame:
    """Pivot each complete 12-sample window, aligned to a multiple of 12, into one row with ``ax1`` to ``ax12``."""
    slot = F.col("slot")
    return (
        samples.where(is_finite("acc_x"))
        .withColumn("slot", F.pmod("sample_no", WINDOW_SIZE))
        .groupBy(
            "recording_id", F.try_subtract("sample_no", slot).alias("first_sample")
        )
        .agg(
            value_if(slot == 0, "subject_id").alias("subject_id"),
            value_if(slot == 0, "sampled_at").alias("recorded_at"),
            *(
                value_if(slot == index, "acc_x").alias(name)
                for index, name in enumerate(NARROW_FEATURES)
            ),
        )
        .dropna(subset=list(NARROW_FEATURES))
    )


@dataclass(frozen=True)
class Tiles:
    """Recordings split into ranges of ``size`` sample numbers, with one row of sorted sample arrays per tile.

    ``offsets`` are relative to the tile's start, and offsets 0 to ``size`` - 1 belong to the tile.
    A tile may also include overlapping samples from adjacent tiles so it can be processed independently.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        samples: DataFrame,
        channels: Sequence[str],
        before: int = 0,
        after: int = 0,
    ) -> Tiles:
        """Build tiles that include ``before`` samples from the previous tile and ``after`` from the next."""
        # Overlapping samples are shuffled twice, so limit them to a quarter of a tile. A power-of-two size
        # ensures that the tile start fits in 64 bits for any 64-bit sample number, even a corrupt one.
        size = max(TILE_SIZE, 1 << (4 * (before + after)).bit_length())
        offset = F.pmod("sample_no", size)
        shift = F.col("shift")
        in_previous_tile = (offset < after).cast("int")
        in_next_tile = (offset >= size - before).cast("int")
        tile_no = (floor_div("sample_no", size) + shift).alias("tile_no")
        tiles_df = (
            samples.withColumn(
                "shift", F.explode(F.sequence(-in_previous_tile, in_next_tile))
            )
            .select(
                "recording_id",
                tile_no,
                (offset - shift * size).cast("int").alias("offset"),
                *channels,
            )
            .groupBy("recording_id", "tile_no")
            .agg(
                F.sort_array(F.collect_set(F.struct("offset", *channels))).alias(
                    "samples"
                )
            )
            .select(
                "recording_id",
                F.try_multiply("tile_no", F.lit(size)).alias("tile_start"),
                F.col("samples.offset").alias("offsets"),
                *(f"samples.{channel}" for channel in channels),
            )
        )
        return cls(tiles_df, size)

    def samples(self, channels: Sequence[str]) -> DataFrame:
        """Return one row per distinct sample. ``previous`` holds the preceding sample, or null after a gap."""

        def get_readings_at(index: Column) -> list[Column]:
            return [F.get(channel, index).alias(channel) for channel in channels]

        current_index = F.col("place")
        offset = F.col("offset")
        is_consecutive = F.get("offsets", current_index - 1) == offset - 1
        return (
            self.rows.select("*", F.posexplode("offsets").alias("place", "offset"))
            .where(offset.between(0, self.size - 1))
            .select(
                "recording_id",
                (F.col("tile_start") + offset).alias("sample_no"),
                *get_readings_at(current_index),
                F.when(
                    is_consecutive, F.struct(*get_readings_at(current_index - 1))
                ).alias("previous"),
            )
        )

    def frames(self, channels: Sequence[str]) -> DataFrame:
        """Return the complete frames that start in each tile, with an array of 128 values per channel."""
        start_offset = F.col("start")
        start_index = F.col("place")
        last_frame_offset = FRAME_SIZE - 1
        frame_starts = self.rows.withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.lit(self.size - 1), F.lit(FRAME_STEP))),
        )
        return (
            with_column_once(
                frame_starts,
                "place",
                F.array_position("offsets", start_offset).cast("int") - 1,
            )
            .where(
                (start_index >= 0)
                & (
                    F.get("offsets", start_index + last_frame_offset)
                    == start_offset + last_frame_offset
                )
            )
            .select(
                "recording_id",
                (F.col("tile_start") + start_offset).alias("first_sample"),
                *(
                    F.slice(channel, start_index + 1, FRAME_SIZE).alias(channel)
                    for channel in channels
                ),
            )
        )


def _pack_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    distinct_rows = (
        pa.table(batch).group_by(batch.schema.names, use_threads=False).aggregate([])
    )
    sorted_rows = distinct_rows.sort_by([(name, "ascending") for name in SAMPLE_KEY])
    recording_diff, sample_diff = (
        pc.pairwise_diff(sorted_rows[name].combine_chunks()) for name in SAMPLE_KEY
    )
    is_consecutive = pc.and_(
        pc.equal(recording_diff, 0), pc.equal(sample_diff, 1)
    ).fill_null(False)

    # Runs break at gaps and block boundaries, so only a complete block produces a full-length run.
    is_run_start = ~np.asarray(is_consecutive) | (
        np.asarray(sorted_rows["sample_no"].fill_null(0)) % FRAME_STEP == 0
    )
    run_no = is_run_start.cumsum()
    in_complete_block = np.bincount(run_no)[run_no] == FRAME_STEP
    is_packed = in_complete_block & ~is_run_start

    has_rest = in_complete_block[~is_packed]
    list_offsets = np.r_[0, has_rest.cumsum()] * (FRAME_STEP - 1)
    readings = [
        pa.ListArray.from_arrays(
            list_offsets, sorted_rows[name].filter(is_packed).combine_chunks()
        )
        for name in CHANNELS
    ]
    rest = pa.StructArray.from_arrays(readings, CHANNELS, mask=pa.array(~has_rest))
    return sorted_rows.filter(~is_packed).append_column("rest", rest).to_batches()


def _pack_blocks(samples: DataFrame) -> DataFrame:
    """Pack each complete block into its first sample's row, with the other samples as per-channel arrays in ``rest``.

    A block is 64 samples aligned to a multiple of 64. Packing avoids shuffling a sample number and row header per
    sample, and fixed block boundaries mean that blocks can still be deduplicated. Samples that do not form a complete
    block within their Arrow batch remain separate rows with a null ``rest``.
    """
    df = samples.select(*SAMPLE_KEY, *CHANNELS)
    dtypes = dict(df.dtypes)
    rest_ddl = to_ddl({name: f"array<{dtypes[name]}>" for name in CHANNELS})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pack_batch(batch)

    return df.mapInArrow(
        pack_partition, to_ddl(dtypes | {"rest": f"struct<{rest_ddl}>"})
    )


def _unpack_blocks(tiles: Tiles) -> Tiles:
    """Unpack each tile's blocks into samples, deduplicating any that arrived both individually and in a block."""

    def unpack_rest(offset: Column, rest: Column) -> Column:
        offsets = F.sequence(offset + 1, offset + FRAME_STEP - 1).alias("offsets")
        return F.when(
            rest.isNotNull(),
            F.arrays_zip(offsets, *(rest[name].alias(name) for name in CHANNELS)),
        )

    def differs_from_previous(sample: Column, index: Column) -> Column:
        previous = F.get("samples", index - 1)
        # Also compare as strings to distinguish 0.0 from -0.0, matching the deduplication in Tiles.of.
        return ~sample.eqNullSafe(previous) | (
            sample.cast("string") != previous.cast("string")
        )

    array_cols = ("offsets", *CHANNELS)
    unpacked_samples = F.flatten(
        F.array_compact(F.zip_with("offsets", "rest", unpack_rest))
    )
    tiles_df = (
        tiles.rows.withColumn(
            "samples",
            F.sort_array(F.concat(F.arrays_zip(*array_cols), unpacked_samples)),
        )
        .withColumn("samples", F.filter("samples", differs_from_previous))
        .select(
            "recording_id", "tile_start", *(f"samples.{name}" for name in array_cols)
        )
    )
    return Tiles(tiles_df, tiles.size)


def frames(samples: DataFrame) -> DataFrame:
    """Build 128-sample frames starting at multiples of 64 (50% overlap) from samples with six finite readings."""
    blocks = _pack_blocks(samples.where(has_finite_channels(CHANNELS)))
    # The overlap is exactly one block, so a block belongs to the same tiles as its first sample.
    tiles = Tiles.of(blocks, [*CHANNELS, "rest"], after=FRAME_OVERLAP)
    return _unpack_blocks(tiles).frames(CHANNELS)
