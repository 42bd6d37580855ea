"""MinHash signatures, LSH band keys and odd sketches of word shingles.

An odd sketch is a bitmap in which each MinHash sample flips one bit. Samples shared by two
documents cancel in the XOR of their sketches, so its population count measures only their
differences and is most precise for highly similar pairs. See Mitzenmacher, Pagh and Pham,
"Efficient Estimation for High Similarities Using Odd Sketches" (2014).

Band keys need few samples and are computed for every text. Distinguishing a similarity of 0.8 from
0.7 takes many more, so sketches use separate samples and are built only for texts that share a band.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from roadflow.llm.arrays import Ragged, mix64, window_hashes
from roadflow.llm.words import LOWER_CASE, Texts, hash_words, text_slices

SKETCH_SAMPLES, SKETCH_BITS = 2048, 4096
SIGNATURE_SCHEMA = "n_shingles long, digest binary, bands array<long>"

# Tolerances for a pair exactly at the threshold: the probability that it shares no band, and the
# number of standard deviations by which its sketch distance may exceed the expected value.
_MISS_PROBABILITY, _DEVIATIONS = 1e-6, 6
_BAND_MATCH_PROBABILITY = 0.25
_MAX_BAND_SIZE = 16
# Bytes of text sketched per chunk, sized so its shingles stay in the CPU cache across all samples.
_SKETCHED_BYTES = 2**17


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard similarity of their shingles is at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    produces a single shingle of all its words, and a text without words produces none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie between 0 and 1"
            )

    @property
    def band_size(self) -> int:
        size = math.floor(math.log(_BAND_MATCH_PROBABILITY, self.threshold))
        return min(max(size, 1), _MAX_BAND_SIZE)

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(_MISS_PROBABILITY, 1 - self.threshold**self.band_size)
        )

    @property
    def max_sketch_distance(self) -> int:
        """Probabilistic upper bound on the Hamming distance between sketches of similar texts."""
        expected_flips = 2 * SKETCH_SAMPLES * (1 - self.threshold)
        # Expected distance added by one more flip, given that flips can cancel out.
        gain = math.exp(-2 * expected_flips / SKETCH_BITS)
        sampling_variance = 2 * expected_flips * self.threshold * gain**2
        collision_variance = SKETCH_BITS / 4 * (1 - gain**2) - expected_flips * gain**2
        std_dev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(SKETCH_BITS / 2 * (1 - gain) + _DEVIATIONS * std_dev)

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, shingles: set[bytes], other_shingles: set[bytes]) -> bool:
        """Check whether two shingle sets meet the threshold, using exact integer arithmetic."""
        n_shared = len(shingles & other_shingles)
        n_union = len(shingles) + len(other_shingles) - n_shared
        return (
            n_shared > 0
            and n_shared * self._ratio.denominator >= n_union * self._ratio.numerator
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return a :data:`SIGNATURE_SCHEMA` struct per text. Equal shingle sets share a digest."""
        return pa.concat_arrays(
            [self._sign(texts[text_slice]) for text_slice in text_slices(texts)]
        )

    def sketches(self, texts: pa.Array) -> pa.ListArray:
        """Return the odd sketch of each text as a list of 64-bit integers."""
        offset = self.n_bands * self.band_size
        chunks = (
            texts[text_slice] for text_slice in text_slices(texts, _SKETCHED_BYTES)
        )
        shingle_sets = (hash_shingles(chunk, self.shingle_words) for chunk in chunks)
        samples = (
            _compute_minhashes(chunk, range(offset, offset + SKETCH_SAMPLES))
            for chunk in shingle_sets
        )
        return pa.concat_arrays(
            [_to_list_array(_build_odd_sketches(chunk)) for chunk in samples]
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def _sign(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = hash_shingles(texts, self.shingle_words)
        samples = _compute_minhashes(shingle_sets, range(self.n_bands * self.band_size))
        bands = samples.reshape(len(texts), self.n_bands, self.band_size).sum(axis=2)
        digests = pa.array(
            [xxh3_128_digest(row) for row in shingle_sets.rows()], pa.binary()
        )
        columns = [shingle_sets.lengths, digests, _to_list_array(bands)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands"])


def hash_shingles(texts: Texts, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    words = hash_words(texts, LOWER_CASE)
    is_shingle_start = words.starts_window(width)
    hashes = np.resize(window_hashes(words.values, width), len(words.values))
    for short_text_index in np.flatnonzero(
        (0 < words.lengths) & (words.lengths < width)
    ):
        start, end = words.offsets[short_text_index : short_text_index + 2]
        hashes[start] = window_hashes(words.values[start:end], end - start)[0]
        is_shingle_start[start] = True
    shingles = Ragged(hashes, words.offsets).filter(is_shingle_start)
    for row in shingles.rows():
        row.sort()
    is_duplicate = shingles.starts_window(2) & (
        shingles.values == np.roll(shingles.values, -1)
    )
    return shingles.filter(~is_duplicate)


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every left sketch and every right sketch."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_word, right_word in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances


def _compute_minhashes(shingle_sets: Ragged, permutations: range) -> np.ndarray:
    """Return each set's minimum under each permutation, hashed with that permutation's seed."""
    seeds = np.array(permutations, np.uint64) + 1
    elements = shingle_sets.values.astype(np.uint32)
    is_nonempty = shingle_sets.lengths > 0
    starts = shingle_sets.offsets[:-1][is_nonempty]
    permuted = np.empty_like(elements)
    minima = np.zeros((len(is_nonempty), len(seeds)), np.uint64)
    minima[is_nonempty] = np.column_stack(
        [
            np.minimum.reduceat(
                np.multiply(elements, odd_multiplier, out=permuted), starts
            )
            for odd_multiplier in mix64(seeds).astype(np.uint32) | 1
        ]
    )
    return mix64(minima | seeds << 32)


def _build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    bit_positions = (samples % SKETCH_BITS).view(np.int64)
    flip_counts = (np.bincount(row, minlength=SKETCH_BITS) for row in bit_positions)
    return np.array([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_columns = matrix.shape
    return Ragged(
        matrix.view(np.int64).ravel(), np.arange(n_rows + 1) * n_columns
    ).to_lists()
