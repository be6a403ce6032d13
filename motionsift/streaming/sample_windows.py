"""Stateful windowing of a raw sample stream into twelve-sample readings.

State is keyed by *block*: 256 consecutive windows of 16 adjacent recordings. This distributes a long recording
across many tasks and batches short ones into a single Python call. Each block buffers the samples of its incomplete
windows and tracks completed ones in a bitmap, so samples and duplicates can arrive at any time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from motionsift.functions.expressions import floor_div, is_finite
from motionsift.operators.forests import Forest
from motionsift.operators.samples import WINDOW_SIZE
from motionsift.session import ROCKSDB_STATE_STORE_CONF
from motionsift.streaming.sinks import AppendTable

BLOCK_RECORDINGS, BLOCK_WINDOWS = 16, 256

_MISSING_TIMESTAMP = np.iinfo(np.int64).min
_EMPTY_COMPLETION_BITMAP = bytes(BLOCK_RECORDINGS * BLOCK_WINDOWS // 8)

# A partial window: its index within the block, its start time and its sample values (NaN where missing).
_PARTIAL_WINDOW_DTYPE = np.dtype(
    [("place", "<i2"), ("time", "<i8"), ("values", "<f8", WINDOW_SIZE)]
)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def _pack_partial_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch into one row of serialized partial windows per block before the shuffle."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [
                (name, "ascending")
                for name in ("first_recording", "first_window", "place")
            ]
        )
        first_recording, first_window, window_idx, sample_idx, timestamps, values = (
            column.to_numpy() for column in sorted_batch.columns
        )
        is_block_start = _run_start_mask(first_recording) | _run_start_mask(
            first_window
        )
        is_window_start = is_block_start | _run_start_mask(window_idx)
        partial_idx = is_window_start.cumsum() - 1

        partials = np.empty(partial_idx[-1] + 1, _PARTIAL_WINDOW_DTYPE)
        partials["place"], partials["values"] = window_idx[is_window_start], np.nan
        partials["values"][partial_idx, sample_idx] = values
        partials["time"] = np.maximum.reduceat(
            timestamps, np.flatnonzero(is_window_start)
        )
        yield pa.record_batch(
            {
                "first_recording": first_recording[is_block_start],
                "first_window": first_window[is_block_start],
                "parts": [
                    block.tobytes()
                    for block in np.split(partials, partial_idx[is_block_start][1:])
                ],
            }
        )


def _merged(partials: np.ndarray) -> np.ndarray:
    """Merge partial windows into one record per window, combining their samples."""
    partials = partials[np.argsort(partials["place"])]
    group_starts = np.unique(partials["place"], return_index=True)[1]
    merged = partials[group_starts]
    merged["time"] = np.maximum.reduceat(partials["time"], group_starts)
    merged["values"] = np.fmax.reduceat(partials["values"], group_starts)
    return merged


def _emit_completed_windows(
    key: tuple[int, int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    first_recording, first_window = key
    completion_bitmap, pending_bytes = (
        state.get if state.exists else (_EMPTY_COMPLETION_BITMAP, b"")
    )
    is_emitted = np.unpackbits(np.frombuffer(completion_bitmap, np.uint8)).astype(bool)
    partials = np.frombuffer(pending_bytes, _PARTIAL_WINDOW_DTYPE)
    for pdf in pdf_iter:
        partials = _merged(
            np.concatenate(
                [partials, np.frombuffer(b"".join(pdf["parts"]), _PARTIAL_WINDOW_DTYPE)]
            )
        )

    partials = partials[~is_emitted[partials["place"]]]
    is_complete = ~np.isnan(partials["values"]).any(axis=1)
    completed_windows = partials[is_complete]
    is_emitted[completed_windows["place"]] = True
    state.update((np.packbits(is_emitted).tobytes(), partials[~is_complete].tobytes()))
    if len(completed_windows):
        recording_offset, window_offset = np.divmod(
            completed_windows["place"].astype(np.int64), BLOCK_WINDOWS
        )
        yield pd.DataFrame(
            {
                "recording_id": first_recording + recording_offset,
                "first_sample": (first_window + window_offset) * WINDOW_SIZE,
                "time": completed_windows["time"],
                "features": list(np.ascontiguousarray(completed_windows["values"])),
            }
        )


def stream_completed_windows(samples_df: DataFrame) -> DataFrame:
    """Return a stream of readings, each emitted once, in the micro-batch that completes its window."""
    window_no = floor_div("sample_no", WINDOW_SIZE)
    recording_offset = F.pmod("recording_id", BLOCK_RECORDINGS)
    window_offset = F.pmod(window_no, BLOCK_WINDOWS)
    sample_idx = F.pmod("sample_no", WINDOW_SIZE)
    indexed_df = samples_df.where(is_finite("acc_x")).select(
        (F.col("recording_id") - recording_offset).alias("first_recording"),
        (window_no - window_offset).alias("first_window"),
        (recording_offset * BLOCK_WINDOWS + window_offset).alias("place"),
        sample_idx.alias("slot"),
        F.coalesce(
            F.when(sample_idx == 0, F.unix_micros("sampled_at")),
            F.lit(_MISSING_TIMESTAMP),
        ).alias("time"),
        "acc_x",
    )
    return (
        indexed_df.mapInArrow(
            _pack_partial_windows,
            "first_recording bigint, first_window bigint, parts binary",
        )
        .groupBy("first_recording", "first_window")
        .applyInPandasWithState(
            _emit_completed_windows,
            outputStructType="recording_id bigint, first_sample bigint, time bigint, features array<double>",
            stateStructType="finished binary, waiting binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumn(
            "recorded_at",
            F.timestamp_micros(F.nullif("time", F.lit(_MISSING_TIMESTAMP))),
        )
        .drop("time")
    )


class WindowPredictions(AppendTable):
    """Stores a narrow forest's prediction for each window of a sample stream once the window is complete."""

    stream_settings = ROCKSDB_STATE_STORE_CONF

    def __init__(self, spark: SparkSession, output_dir: str, forest: Forest) -> None:
        super().__init__(spark, output_dir)
        self.forest = forest

    def prepare(self, samples_df: DataFrame) -> DataFrame:
        return stream_completed_windows(samples_df)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        # Score here because Spark 4.1 cannot run a Python UDF directly on the output of a stateful one.
        predictions_df = self.forest.score(batch_df).selectExpr(
            "recording_id",
            "first_sample",
            "recorded_at",
            "probability[1] AS probability_1",
            "prediction",
        )
        super().write(predictions_df, batch_no)
