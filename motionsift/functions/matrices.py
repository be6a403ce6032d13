"""Conversions between Arrow list columns and numpy matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array) -> np.ndarray:
    """One matrix row for each list. The lists must be equally long; null entries become NaN."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """One list for each matrix row, or null where ``missing`` is true."""
    n_rows, width = matrix.shape
    offsets = pa.array(np.arange(n_rows + 1) * width, pa.int32())
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """A vector as a column with null for NaN, or a matrix as a list column."""
    return to_lists(values) if values.ndim == 2 else pa.array(values, from_pandas=True)
