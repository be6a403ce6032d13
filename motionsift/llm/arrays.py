"""Ragged arrays backed by flat NumPy arrays, so tasks can vectorize operations across documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Group values into rows by ``row_indices``, preserving their order within each row."""
        return cls.of_sizes(
            values[np.argsort(row_indices, kind="stable")],
            np.bincount(row_indices, minlength=n_rows),
        )

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """Convert a string or binary column, interpreting its bytes as ``dtype``. Nulls become empty rows."""
        column = _combine_chunks(column.cast(pa.large_binary()))
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert a numeric list column. Nulls become empty rows."""
        column = _combine_chunks(column)
        return cls.of_sizes(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        sizes = np.concatenate([part.sizes for part in parts])
        return cls.of_sizes(np.concatenate([part.values for part in parts]), sizes)

    @classmethod
    def interleave(cls, parts: Sequence[tuple[np.ndarray, RaggedArray]]) -> RaggedArray:
        """Merge ``(row_indices, rows)`` pairs into one array ordered by row index."""
        row_indices, rows = zip(*parts)
        return cls.stack(rows).take(
            np.argsort(np.concatenate(row_indices), kind="stable")
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def like(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return RaggedArray.of_sizes(self.values[ranges(starts, sizes)], sizes)

    def joined(self, index_groups: RaggedArray) -> RaggedArray:
        """Concatenate the rows referenced by each row of ``index_groups`` into one output row."""
        gathered = self.take(index_groups.values)
        return RaggedArray(gathered.values, gathered.offsets[index_groups.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type | None = None) -> np.ndarray:
        is_nonempty = self.sizes > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype or self.values.dtype)
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=sums.dtype
        )
        return sums

    def first_in_row(self) -> np.ndarray:
        """Return a boolean mask marking the first value of each row."""
        is_row_start = np.zeros(len(self.values) + 1, bool)
        is_row_start[self.offsets] = True
        return is_row_start[:-1]

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.like(values).where(
            self.first_in_row() | (values != np.roll(values, 1))
        )

    def runs(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the starts and exclusive ends of each row's runs of true values, as indices into ``values``."""
        is_row_start = self.first_in_row()
        starts = np.flatnonzero(self.values & (is_row_start | ~np.roll(self.values, 1)))
        ends = (
            np.flatnonzero(self.values & np.roll(is_row_start | ~self.values, -1)) + 1
        )
        return RaggedArray(starts, np.searchsorted(starts, self.offsets)), ends

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def encode_varints(rows: RaggedArray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as varints: seven data bits per byte plus a high continuation bit."""
    byte_widths = np.ones(len(rows.values), np.int8)
    for bits in range(7, int(rows.values.max(initial=0)).bit_length(), 7):
        byte_widths += rows.values >= 1 << bits
    offsets = sizes_to_offsets(byte_widths)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = rows.values
    while len(remaining):
        has_more = remaining > 127
        encoded[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return RaggedArray(encoded, offsets[rows.offsets]).to_binary()


def decode_varints(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Decode a binary column produced by ``encode_varints``."""
    encoded = RaggedArray.of_bytes(column)
    starts = np.flatnonzero(np.roll(encoded.values, 1) < 128)
    values = np.zeros(len(starts), np.int64)
    pending = np.arange(len(starts))
    byte_index = 0
    while len(pending):
        current_bytes = encoded.values[starts[pending] + byte_index]
        values[pending] |= (current_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[current_bytes > 127]
        byte_index = byte_index + 1
    return RaggedArray(values, np.searchsorted(starts, encoded.offsets))


def encode_delta_varints(rows: RaggedArray) -> pa.BinaryArray:
    """Delta-encode rows of ascending non-negative integers as varints."""
    return encode_varints(
        rows.like(
            np.where(rows.first_in_row(), rows.values, np.diff(rows.values, prepend=0))
        )
    )


def decode_delta_varints(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Decode a binary column produced by ``encode_delta_varints``."""
    deltas = decode_varints(column)
    prefix_sums = sizes_to_offsets(deltas.values)
    return deltas.like(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.sizes)
    )
