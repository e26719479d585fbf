"""Executor-side helpers for ragged arrays and for splitting Arrow batches into size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 256
SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list array. Null lists become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0)
        return cls.from_sizes(np.asarray(pc.list_flatten(lists)), np.asarray(sizes))

    @classmethod
    def ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` is ``range(starts[i], starts[i] + sizes[i])``."""
        shifts = starts - (np.cumsum(sizes) - sizes)
        return cls.from_sizes(np.arange(sizes.sum()) + np.repeat(shifts, sizes), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        indices = RaggedArray.ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        return indices.with_values(self.values[indices.values])

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Truncate each row ``i`` to at most ``sizes[i]`` values."""
        indices = RaggedArray.ranges(self.offsets[:-1], np.minimum(sizes, self.sizes))
        return indices.with_values(self.values[indices.values])

    def sums(self) -> np.ndarray:
        prefix_sums = np.concatenate(
            [np.zeros(1, self.values.dtype), np.cumsum(self.values)]
        )
        return np.diff(prefix_sums[self.offsets])

    def distinct(self) -> RaggedArray:
        """Return the distinct values of each row, in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(sorted_rows.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def histograms(self, width: int, weights: np.ndarray | None = None) -> np.ndarray:
        """Return a matrix of per-row counts, optionally weighted, of the values 0 to ``width - 1``."""
        counts = np.bincount(
            self.owners * width + self.values, weights, len(self) * width
        )
        return counts.astype(np.float32).reshape(len(self), width)


def iter_slices(
    *texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[list[pa.Array]]:
    """Yield slices of equal-length columns that exceed ``max_bytes`` by at most one row. Texts are never split."""
    sizes = sum(
        np.asarray(pc.binary_length(column).fill_null(0), np.int64) for column in texts
    )
    weights = np.maximum(sizes, max_bytes // max_rows)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(weights) - weights) // max_bytes)) + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(sizes)]):
        yield [column[start:end] for column in texts]


def text_udf(
    function: Callable[..., pa.Array], return_type: str, **limits: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each slice of its text arguments; see :func:`iter_slices`.

    Working memory therefore scales with the slice size or the longest text, not with Spark's batch size.
    """

    def apply_in_slices(*texts: pa.Array) -> pa.Array:
        # Python workers are reused, and Arrow's allocator would retain memory freed by earlier batches and tasks.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [function(*columns) for columns in iter_slices(*texts, **limits)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_sparse_rows(matrix: np.ndarray) -> pa.StructArray:
    """Return the non-zero entries of each row as a struct matching ``SPARSE_ROW_SCHEMA``."""
    rows, columns = np.nonzero(matrix)
    indices = RaggedArray.from_sizes(
        columns.astype(np.int32), np.bincount(rows, minlength=len(matrix))
    )
    return to_struct_array(
        columns=indices.to_arrow(),
        values=indices.with_values(matrix[rows, columns]).to_arrow(),
    )
