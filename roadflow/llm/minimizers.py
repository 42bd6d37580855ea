"""Select a minimizer (anchor n-gram) for each text window. Equal windows get equal minimizers.

Adjacent windows usually share a minimizer, so a text has far fewer minimizers than windows. See
Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from roadflow.llm.arrays import Ragged, mix64, find_runs, window_hashes
from roadflow.llm.words import Texts

_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


class WindowConfig(NamedTuple):
    """Window size (``width``) and minimizer size (``gram``), in symbols produced by ``encode``."""

    encode: Callable[[Texts], Ragged]
    dtype: type
    width: int
    gram: int


class Segments(NamedTuple):
    """Runs of windows: those starting in ``[starts[i], ends[i])`` share minimizer ``anchors[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def find_segments(texts: Ragged, config: WindowConfig) -> Segments:
    """Group consecutive windows by minimizer, the leftmost n-gram with the lowest hash."""
    is_window_start = texts.starts_window(config.width)
    segments = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(texts.values) - config.width + 1, _CHUNK_SIZE):
        gram_hashes = window_hashes(
            texts.values[offset : offset + _CHUNK_SIZE + config.width - 1], config.gram
        )
        sort_keys = gram_hashes & ~_POSITION_MASK | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(sort_keys, config.width - config.gram + 1)
        positions = (min_keys & _POSITION_MASK).astype(np.int32)
        starts, ends = find_runs(
            (positions + 1) * is_window_start[offset : offset + len(positions)]
        )
        segments.append(
            (offset + starts, offset + ends, mix64(gram_hashes[positions[starts]]))
        )
    return Segments(*map(np.concatenate, zip(*segments)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
