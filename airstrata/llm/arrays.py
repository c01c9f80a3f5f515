"""NumPy views of Arrow batches, for the work inside a task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths in one array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, running_offsets(sizes))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
    ) -> "Ragged":
        """The bytes of a string or binary column as values of ``dtype``. A null is an empty row."""
        whole = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        whole = whole.cast(pa.large_binary()).fill_null(b"")
        if not len(whole):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = whole.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(whole) + 1, 8 * whole.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        return gather_slices(self.values, self.offsets[rows], self.sizes[rows])

    def joined(self, groups: np.ndarray) -> "Ragged":
        """One row per group of consecutive rows; ``groups`` are the groups' offsets."""
        return Ragged(self.values, self.offsets[groups])

    def sums(self) -> np.ndarray:
        """Each row's sum, modulo 2**64."""
        running = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, dtype=np.uint64, out=running[1:])
        return np.diff(running[self.offsets])


def running_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + size)``, one range after the other."""
    offsets = running_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def gather_slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    return Ragged.of_sizes(values[concat_ranges(starts, sizes)], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def equals_next(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """For every row but the last, whether the next row has the same values in these null-free columns."""
    same = [
        pc.equal(batch[name][:-1], batch[name][1:]).to_numpy(zero_copy_only=False)
        for name in columns
    ]
    return np.logical_and.reduce(same)


def adjacent_flag_mask(between: np.ndarray, at_ends: bool) -> np.ndarray:
    """For every row, whether a flag between it and a neighbour is set; ``at_ends`` stands beyond the two ends."""
    flags = np.concatenate([[at_ends], between, [at_ends]])
    return flags[:-1] | flags[1:]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. There must be at least one span."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = starts[1:] > ends[:-1]
    return starts[np.append(True, gap)], ends[np.append(gap, True)]
