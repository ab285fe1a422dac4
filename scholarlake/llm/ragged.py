"""Ragged arrays: variable-length rows in one flat numpy array, for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Ragged:
        bounds = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
        return cls(values, bounds)

    @classmethod
    def of_lists(cls, rows: Iterable[Iterable[int]], dtype: DTypeLike) -> Ragged:
        values, bounds = [], [0]
        for row in rows:
            values += row
            bounds.append(len(values))
        return cls(np.array(values, dtype), np.array(bounds, np.int64))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Ragged:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """Return a view of the bytes of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = np.flatnonzero(self.lengths)
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[non_empty], dtype=sums.dtype
        )
        return sums

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.bounds[rows]
        lengths = self.bounds[1:][rows] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], Ragged(mask, self.bounds).sums())

    def distinct(self) -> Ragged:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def joined(self, bounds: np.ndarray) -> Ragged:
        """Concatenate rows ``bounds[n]:bounds[n + 1]`` into output row ``n``."""
        return Ragged(self.values, self.bounds[bounds])

    def followed_by(self, other: Ragged) -> Ragged:
        bounds = np.concatenate([self.bounds, other.bounds[1:] + self.bounds[-1]])
        return Ragged(np.concatenate([self.values, other.values]), bounds)

    def to_binary(self) -> pa.Array:
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)
