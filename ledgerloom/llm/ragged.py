"""Ragged arrays: variable-length rows in one flat array, used for a task's batch of documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal elements in ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous, similarly sized slices of at most ``limit`` plus one row."""
    offsets = lengths_to_offsets(sizes)
    target_size = offsets[-1] // (offsets[-1] // limit + 1) + 1
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(offsets[:-1] // target_size).tolist())
    )


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all of ``values``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, array: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> "Ragged":
        """Reinterpret the bytes of a null-free string or binary array as rows of ``dtype``."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> "Ragged":
        """Build a ragged array from a list of lists."""
        values = np.array([value for row in rows for value in row], dtype)
        return cls(values, lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given ``values``."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        return Ragged.from_arrow(self.to_binary().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, keeping every row even if it becomes empty."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Merge each group of consecutive rows into one row. ``group_offsets`` are row indices."""
        return Ragged(self.values, self.offsets[group_offsets])

    def followed_by(self, value: int, repeats: np.ndarray | int = 1) -> "Ragged":
        """Return a copy with ``value`` appended ``repeats`` times to each row."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], repeats), value)
        return Ragged(values, lengths_to_offsets(self.lengths + repeats))

    def sums(self, dtype: DTypeLike) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_boundary[self.offsets] = True
        runs = np.flatnonzero(is_boundary)
        return Ragged(values[runs[:-1]], np.searchsorted(runs, self.offsets)), np.diff(
            runs
        )

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        return self.counted()[0]
