"""Vectorized word tokenization and hashing for text columns, avoiding a Python object per word."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from roadflow.llm.arrays import Ragged, from_binary, mix64, chunk_by_size

Texts = pa.Array | pa.ChunkedArray

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19

# Per-row overhead added to each text's length, which bounds the number of rows in a slice.
_ROW_BYTES = 64
_SPACE = ord(" ")
_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 32
# Scripts that may not delimit words with spaces: Thai to Myanmar, Khmer, and East Asian scripts.
_UNSPACED_CHARACTER = "([\u0e00-\u109f\u1780-\u17ff\u2e80-\ud7ff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff])"
# Non-ASCII punctuation and whitespace.
_WIDE_SEPARATOR = r"[^\PP\x00-\x7F]|[^\PZ\x00-\x7F]"
# The lowest UTF-8 lead byte of a non-ASCII character, and the lead byte of the Latin-1 letters.
_FIRST_LEAD_BYTE, _LATIN_LETTERS = 0xC2, 0xC3


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and, optionally, A-Z to a-z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


VERBATIM = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
NO_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)


class Words(NamedTuple):
    """Tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]`` and is followed by a space.

    Text ``t`` covers word indices from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_slices(texts: Texts, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each, without splitting any text."""
    return chunk_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES, max_bytes
    )


def split_words(texts: Texts, translation_table: bytes) -> Words:
    """Apply ``translation_table`` and split each text into words. Null texts have no words."""
    padded = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    # Add one leading space, and enough trailing spaces to read eight bytes from inside any word.
    data = np.frombuffer(
        b" " + padded.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = data != _SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, padded.offsets + 1))


def hash_words(texts: Texts, translation_table: bytes) -> Ragged:
    """Return a 64-bit hash of each word, with one row per text."""
    data, starts, ends, offsets = split_words(texts, translation_table)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    pending = slice(None)
    for byte_offset in range(0, _LONG_WORD, 8):
        mask = _LOW_BYTES[np.minimum(lengths[pending] - byte_offset, 8)]
        hashes[pending] = mix64(
            hashes[pending] ^ (uint64_view[starts[pending] + byte_offset] & mask)
        )
        pending = np.flatnonzero(lengths > byte_offset + 8)
    for word_index in pending.tolist():
        hashes[word_index] = xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return Ragged(hashes, offsets)


def hash_bare_words(texts: Texts) -> Ragged:
    """Apply :func:`hash_words`, ignoring ASCII case and treating all punctuation as whitespace.

    In scripts written without spaces, each character counts as a word.
    """
    data = from_binary(texts).values
    if ((data >= _FIRST_LEAD_BYTE) & (data != _LATIN_LETTERS)).any():
        texts = pc.replace_substring_regex(texts, _WIDE_SEPARATOR, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_CHARACTER, r" \1 ")
    return hash_words(texts, NO_PUNCTUATION)
