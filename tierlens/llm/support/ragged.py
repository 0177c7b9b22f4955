"""Variable-length rows stored in one flat array, for vectorised NumPy operations on a whole batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`. The rows cover all of `values`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build from the bytes of each string or binary value. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        _, offsets_buf, data_buf = texts.buffers()
        offsets = np.frombuffer(offsets_buf, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build from a numeric list array. Null lists become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def to_lists(self, dtype: type) -> pa.ListArray:
        """Convert to an Arrow list array, casting the values to the NumPy `dtype`."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(dtype, copy=False)
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return a zero-copy binary array of each row's bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, row_slice: slice) -> Self:
        """Return a slice of consecutive rows without copying their values."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return type(self)(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def emptied(self, mask: np.ndarray) -> Self:
        """Return a copy in which the rows selected by `mask` are empty."""
        return type(self)(
            self.values[np.repeat(~mask, self.lengths)],
            lengths_to_offsets(self.lengths * ~mask),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = type(self)(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        unique_indices = np.flatnonzero(sorted_rows.changes())
        return type(self)(
            sorted_rows.values[unique_indices],
            np.searchsorted(unique_indices, self.offsets),
        )
