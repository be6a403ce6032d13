"""Distributed sums of fixed-size NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``summarize`` over all Arrow batches of ``df``, returning zeros for empty input.

    Each task emits one partial sum, and these are added element-wise in a shuffle, so the driver
    collects only a single array of ``shape``, regardless of row or task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (summarize(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "amount": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, amount double")
    indices, values = partial_sums.groupBy("place").sum("amount").toArrow().columns
    result = np.zeros(shape)
    result.flat[indices.to_numpy()] = values.to_numpy()
    return result
