"""Vectorised NumPy helpers for processing batches of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class Ragged(NamedTuple):
    """A ragged array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every element in that row."""
        return np.repeat(row_values, self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Keep the elements where ``mask`` is true, preserving the number of rows."""
        starts, ends = find_runs(mask, self.offsets)
        offsets = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Ragged(self.values[mask], offsets)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the elements that start a full ``width`` window within their row."""
        starts = self.offsets[:-1]
        return ranges_to_mask(
            starts, np.maximum(self.offsets[1:] - width + 1, starts), len(self.values)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return each row's raw bytes as an Arrow binary array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def release_memory() -> None:
    """Return unused memory to the OS, so idle Spark workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8) -> Ragged:
    """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def gather_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Gather slices of ``values`` into a ragged array, one row per slice."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, values)
    return Ragged(np.asarray(views.flatten()), lengths_to_offsets(ends - starts))


def concat_rows(parts: Iterable[Ragged]) -> Ragged:
    """Concatenate the rows of one or more ragged arrays."""
    values, lengths = zip(*((part.values, part.lengths) for part in parts))
    return Ragged(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Expand each ``[start, end)`` range into a row of consecutive integers."""
    offsets = lengths_to_offsets(ends - starts)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts),
        offsets,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert ranges to a boolean mask of length ``size``. Ranges may overlap and be unsorted."""
    order = np.argsort(starts, kind="stable")
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.concatenate([[0], ends])[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the groups of consecutive elements that are equal in every key."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def find_runs(
    labels: np.ndarray, splits: np.ndarray | None = None, max_length: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of the same non-zero label.

    Runs are also split at the offsets in ``splits`` and after every ``max_length`` elements.
    """
    edges = (
        group_offsets(labels)
        if splits is None
        else np.union1d(group_offsets(labels), splits)
    )
    is_nonzero = labels[edges[:-1]] != 0
    starts = edges[:-1][is_nonzero]
    ends = edges[1:][is_nonzero]
    if max_length:
        chunks = expand_ranges(np.zeros_like(starts), -((starts - ends) // max_length))
        starts = chunks.spread(starts) + chunks.values * max_length
        ends = np.minimum(chunks.spread(ends), starts + max_length)
    return starts, ends


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds ``limit`` by at most their last item."""
    offsets = group_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values ^= values >> 27
    values *= np.uint64(_MIX_2)
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values in O(log width) passes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, span = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(_GOLDEN, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[span:]
            span += 1
    return mix64(hashes)
