"""Ragged arrays backed by a flat NumPy array, for vectorised processing of the words in a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, _sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_sizes(
            np.asarray(pc.list_flatten(list_array)),
            np.asarray(pc.list_value_length(list_array)),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], _sizes_to_offsets(mask)[self.offsets])

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        indices = ranges(starts, self.offsets[1:][rows] - starts)
        return indices.holding(self.values[indices.values])

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value v with the elements of `lookup[v]`, flattening within each row."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.offsets[self.offsets])

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.holding(values).where(is_first[:-1])

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each row to one value, such as its sum or minimum. Empty rows reduce to 0."""
        non_empty = self.sizes > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result


def ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Build a ragged array whose row i holds `sizes[i]` consecutive integers starting at `starts[i]`."""
    offsets = _sizes_to_offsets(sizes)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets
