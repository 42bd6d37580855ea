"""Inverted index of benchmark items for finding every text window that could leak an item."""

from collections.abc import Iterator

import numpy as np

from roadflow.llm.arrays import (
    Ragged,
    group_offsets,
    lengths_to_offsets,
    chunk_by_size,
    expand_ranges,
    find_runs,
    window_hashes,
)
from roadflow.llm.evidence import MIN_OVERLAP, VERBATIM_WORDS
from roadflow.llm.latent import hashes_to_term_ids

# An item's most common words, up to this fraction of its IDF, are assumed to be in every window.
_ASSUMED_SHARE = MIN_OVERLAP / 2
# Fixed-point scale for summing IDF as integers. Rounding favours keeping the window.
_UNITS = 1024
_FILTER_BITS = 20
# Number of key occurrences aggregated per chunk.
_HITS_PER_CHUNK = 2**18


class ItemIndex:
    """Index of each item's rare words and long n-grams, stored as weighted keys.

    Every leak contains a long n-gram of its item or enough of its IDF, so the keys in a leaking
    window always reach the item's weight threshold. ``window_sizes`` gives each item's window
    size in words.
    """

    def __init__(self, items: Ragged, idf: np.ndarray, window_sizes: np.ndarray):
        n_items = len(window_sizes)
        word_item_ids = items.spread(np.arange(n_items))
        item_ids, words = _deduplicate_pairs(word_item_ids, items.values)
        order = np.lexsort((idf[hashes_to_term_ids(words)], item_ids))
        item_ids, words = item_ids[order], words[order]
        weights = idf[hashes_to_term_ids(words)].astype(np.float64) * _UNITS
        totals = np.bincount(item_ids, weights, n_items)
        cumulative_weights = np.cumsum(weights) - (np.cumsum(totals) - totals)[item_ids]
        is_rare = cumulative_weights > _ASSUMED_SHARE * totals[item_ids]
        common_weights = np.bincount(item_ids, weights * ~is_rare, n_items)
        self._needed = (MIN_OVERLAP * totals - common_weights).astype(np.int64)
        self._widths = window_sizes

        starts = np.flatnonzero(items.starts_window(VERBATIM_WORDS))
        ngrams = window_hashes(items.values, VERBATIM_WORDS)[starts]
        ngram_item_ids, ngrams = _deduplicate_pairs(word_item_ids[starts], ngrams)

        item_ids = np.concatenate([item_ids[is_rare], ngram_item_ids])
        keys = np.concatenate([words[is_rare], ngrams])
        weights = np.concatenate(
            [np.ceil(weights[is_rare]).astype(np.int64), self._needed[ngram_item_ids]]
        )
        order = np.argsort(item_ids)
        self._owners = item_ids[order]
        self._weights = weights[order]
        self._offsets = np.searchsorted(self._owners, np.arange(n_items + 1))
        self._keys, self._key_numbers = np.unique(keys[order], return_inverse=True)
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[_filter_slots(self._keys)] = True

    def candidates(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, first start, last start) per run of windows meeting the threshold."""
        keys, positions, min_starts = self._occurrences(texts)
        hit_starts = np.searchsorted(keys, self._keys, "left")[self._key_numbers]
        hit_ends = np.searchsorted(keys, self._keys, "right")[self._key_numbers]
        for chunk in chunk_by_size(
            np.diff(lengths_to_offsets(hit_ends - hit_starts)[self._offsets]),
            _HITS_PER_CHUNK,
        ):
            entries = slice(self._offsets[chunk.start], self._offsets[chunk.stop])
            hits = expand_ranges(hit_starts[entries], hit_ends[entries])
            item_ids = hits.spread(self._owners[entries])
            weights = hits.spread(self._weights[entries])
            # Each key enters the sliding window at one start position and exits at a later one.
            exits = positions[hits.values] + 1
            enters = np.maximum(exits - self._widths[item_ids], min_starts[hits.values])
            item_ids = np.tile(item_ids, 2)
            starts = np.concatenate([exits, enters])
            # Exits sort first on ties, so the running sum returns to 0 between texts.
            order = np.argsort(
                item_ids * (len(texts.values) + 1) + starts, kind="stable"
            )
            item_ids, starts = item_ids[order], starts[order]
            window_weights = np.cumsum(np.concatenate([-weights, weights])[order])
            run_starts, run_ends = find_runs(window_weights >= self._needed[item_ids])
            text_ids = np.searchsorted(texts.offsets, starts[run_starts], "right") - 1
            offsets = texts.offsets[text_ids]
            columns = (
                text_ids,
                item_ids[run_starts],
                starts[run_starts] - offsets,
                starts[run_ends] - 1 - offsets,
            )
            yield from zip(*(column.tolist() for column in columns))

    def _occurrences(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted keys that pass the prefilter, their positions and earliest window starts.

        The earliest start is in the same text and after the key's previous occurrence, so a key
        is counted only once per window.
        """
        keys = np.concatenate(
            [texts.values, window_hashes(texts.values, VERBATIM_WORDS)]
        )
        hits = np.flatnonzero(self._filter[_filter_slots(keys)])
        hits = hits[np.argsort(keys[hits], kind="stable")]
        keys = keys[hits]
        positions = hits % len(texts.values)
        min_starts = texts.offsets[
            np.searchsorted(texts.offsets, positions, "right") - 1
        ]
        repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        min_starts[repeats] = np.maximum(
            min_starts[repeats], positions[repeats - 1] + 1
        )
        return keys, positions, min_starts


def _deduplicate_pairs(
    item_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, item_ids))
    unique_indices = order[group_offsets(item_ids[order], keys[order])[:-1]]
    return item_ids[unique_indices], keys[unique_indices]


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> (64 - _FILTER_BITS)).view(np.int64)
