"""Suffix array construction by two-stage sorting.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from roadflow.llm.arrays import group_offsets, lengths_to_offsets, expand_ranges


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. The order of
    the L-type suffixes is induced from them. If ``depth`` is the length of the data, the result is
    the full suffix array.
    """
    if not len(data):
        return np.empty(0, np.int64)
    s_type_mask = _is_s_type(data)
    return _induced_sort(
        data, s_type_mask, _sort_directly(data, np.flatnonzero(s_type_mask), depth)
    )


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, up to ``depth``."""
    padded = np.pad(data, (0, depth + 8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = np.full(len(suffixes), depth)
    lengths[:1] = 0
    active = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        shifted = uint64_view[offset:]
        diff_bits = shifted[suffixes[active]] ^ shifted[suffixes[active - 1]]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active] = offset + (trailing_zeros >> 3).astype(np.int64)
        active = active[diff_bits == 0]
    lengths[1:] = np.minimum(
        lengths[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    )
    return np.minimum(lengths, depth)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those whose leading byte is smaller than the next differing byte."""
    run_offsets = group_offsets(data)
    run_bytes = data[run_offsets[:-1]]
    return np.repeat(
        np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(run_offsets)
    )


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    # The sort is stable, so reversing puts the shorter suffix first when padding causes a tie.
    starts = starts[::-1]
    prefixes = sliding_window_view(np.pad(data, (0, depth)), depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    return starts[np.asarray(pc.sort_indices(keys))]


def _induced_sort(
    data: np.ndarray, s_type_mask: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes by scanning the first-byte buckets left to right.

    Within a bucket, L-type suffixes precede all S-type ones, and each takes the next free slot when
    the scan reaches its successor. A run of identical bytes would need one step per byte, so all of
    a bucket's runs are inserted at once, ordered by distance from the run end and then by the order
    of the run ends.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    heads = bucket_offsets[:-1].copy()
    suffixes = np.empty(len(data), np.int64)
    n_s_type = np.bincount(data[sorted_s_type], minlength=256)
    suffixes[
        expand_ranges(bucket_offsets[1:] - n_s_type, bucket_offsets[1:]).values
    ] = sorted_s_type
    follows_larger_byte = np.concatenate([[False], data[:-1] > data[1:], [True]])
    follows_same_byte = np.append(False, data[:-1] == data[1:])
    run_starts = np.flatnonzero(follows_same_byte[1:] & ~follows_same_byte[:-1])

    def insert_predecessors(scanned: np.ndarray) -> None:
        starts = scanned[follows_larger_byte[scanned]] - 1
        first_bytes = data[starts]
        new_heads = heads + np.bincount(first_bytes, minlength=256)
        suffixes[expand_ranges(heads, new_heads).values] = starts[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] = new_heads

    insert_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        run_ends = suffixes[bucket_offsets[byte] : heads[byte]]
        if len(run_ends := run_ends[follows_same_byte[run_ends]]):
            run_positions = _run_positions_from_end(
                run_starts[np.searchsorted(run_starts, run_ends) - 1], run_ends
            )
            suffixes[heads[byte] :][: len(run_positions)] = run_positions
        insert_predecessors(suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]])
    return suffixes


def _run_positions_from_end(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return all but the last position of each run, ordered by distance from the run's end."""
    distances = expand_ranges(np.ones_like(ends), ends - starts + 1)
    return (distances.spread(ends) - distances.values)[
        np.argsort(distances.values, kind="stable")
    ]
