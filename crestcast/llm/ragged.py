"""Variable-length rows stored as flat NumPy arrays, for vectorized processing of text batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Texts are stored as rows of UTF-8 bytes.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1") -> Self:
        """View a binary column without nulls as rows of fixed-width numbers."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: str) -> Self:
        """Build a ragged array by copying integer sequences or byte strings."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __add__(self, other: Self) -> Self:
        offsets = np.append(self.offsets, self.offsets[-1] + other.offsets[1:])
        return Ragged(np.append(self.values, other.values), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return a copy of the rows at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def runs(self, labels: np.ndarray) -> "Spans":
        """Return the maximal runs of equal labels within each row. Label 0 marks a separator."""
        boundaries = np.ones(len(labels) + 1, bool)
        np.not_equal(labels[1:], labels[:-1], out=boundaries[1:-1])
        boundaries[self.offsets] = True
        in_run = labels.astype(bool, copy=False)
        starts = np.flatnonzero(boundaries[:-1] & in_run)
        ends = np.flatnonzero(boundaries[1:] & in_run) + 1
        return Spans(self.values, starts, ends)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def split(self) -> list[np.ndarray]:
        """Return a view of each row."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


@dataclass(frozen=True)
class Spans:
    """Slices ``data[start:end]`` of a byte array, such as the words in a batch of texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        return Spans(self.data, self.starts[index], self.ends[index])

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def by_text(self, values: np.ndarray, texts: Ragged) -> Ragged:
        """Group per-span values by their source text. Spans must be sorted by start offset."""
        return Ragged(values, np.searchsorted(self.starts, texts.offsets))

    def to_ragged(self) -> Ragged:
        """Copy the spans' bytes into a ragged array with one row per span."""
        return Ragged(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )

    def to_bytes(self) -> list[bytes]:
        data = memoryview(self.data)
        return [
            bytes(data[start:end])
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]
