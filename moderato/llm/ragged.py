"""Variable-length rows stored in one flat NumPy array, for vectorized processing of a batch of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


class Ragged:
    """Ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        offsets = np.zeros(len(lengths) + 1, np.int64)
        offsets[1:] = np.cumsum(lengths)
        return cls(values, offsets)

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence], dtype) -> "Ragged":
        values = np.concatenate(
            [np.empty(0, dtype), *(np.asarray(row, dtype) for row in rows)]
        )
        return cls.of_lengths(values, [len(row) for row in rows])

    @classmethod
    def of_binary(cls, array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """Return a read-only view of an Arrow string or binary array, with its bytes interpreted as `dtype`."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls.of_rows([], dtype)
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values, lengths = zip(*((part.values, part.lengths) for part in parts))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        value_indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        value_indices += np.arange(len(value_indices))
        return Ragged.of_lengths(self.values[value_indices], lengths)

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row at that index in `lookup`."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def reduce(self, ufunc: np.ufunc, fill_value=0) -> np.ndarray:
        """Reduce each row with a ufunc such as `np.add`, returning `fill_value` for empty rows."""
        result = np.full(len(self), fill_value, self.values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        # Most CPUs have vector instructions for sorting 32-bit numbers, but not narrower ones.
        upcast = self.with_values(
            self.values.astype(
                np.int32 if self.values.itemsize < 4 else self.values.dtype
            )
        )
        for row in upcast:
            row.sort()
        return self.with_values(upcast.values.astype(self.values.dtype, copy=False))

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within that row."""
        sorted_rows = self.sorted()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return Ragged(
            sorted_rows.values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
