"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roadflow.llm.arrays import Ragged, from_binary, lengths_to_offsets, release_memory
from roadflow.llm.words import Texts, text_slices

_WORDS_PER_CALL = 128
_PUNCTUATION = ".,;:!?"
# Control characters, plus the UTF-8 lead bytes of all whitespace characters and special tokens.
_SPACE_LEAD_BYTES = bytes(range(0x21)) + b"<\xc2\xe1\xe2\xe3"
_SPECIAL_TOKEN = re.compile(rf"<[^\s{_PUNCTUATION}]+")


class TextEncoder:
    """Encodes text with a serialized ``tokenizers`` definition, without adding special tokens."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_word = _is_plain_byte_level(self._tokenizer)

    def encode(self, texts: Texts) -> Ragged:
        """Return the token ids of each text as little-endian uint32 values."""
        if not self._by_word:
            rows = list(map(self._ids, texts.to_pylist()))
            return Ragged(
                np.fromiter(chain(*rows), "<u4"),
                lengths_to_offsets(list(map(len, rows))),
            )
        words, text_offsets = _split_at_safe_boundaries(texts)
        release_memory()
        ids = (
            self._encode_words(from_binary(words.dictionary))
            .to_lists()
            .take(words.indices)
        )
        return Ragged(
            np.asarray(ids.values, "<u4"), np.asarray(ids.offsets)[text_offsets]
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Return each word's token ids, encoding adjacent words together if their boundary is safe."""
        boundaries = words.offsets[1:-1]
        can_merge = _is_safe_boundary(words.values)[boundaries] & (
            words.lengths[1:] > 1
        )
        can_merge[::_WORDS_PER_CALL] = False
        batch_offsets = np.concatenate(
            [[0], boundaries[~can_merge], words.offsets[-1:]]
        )
        texts = _to_string_array(Ragged(words.values, batch_offsets)).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), "<u4")
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        return Ragged(ids, np.searchsorted(token_starts, words.offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_at_safe_boundaries(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words between safe boundaries and each text's first word index."""
    words, counts = [pa.array([], pa.string())], []
    for row_slice in text_slices(texts):
        data = from_binary(texts[row_slice])
        is_boundary = _is_safe_boundary(data.values)
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words.append(_to_string_array(Ragged(data.values, boundaries)))
        counts += np.diff(np.searchsorted(boundaries, data.offsets)).tolist()
    return pa.concat_arrays(words).dictionary_encode(), lengths_to_offsets(counts)


def _to_string_array(utf8: Ragged) -> pa.StringArray:
    return utf8.to_binary().view(pa.string())


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input byte for byte and never cross a safe boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            token.content.isascii()
            and _SPECIAL_TOKEN.fullmatch(token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _is_safe_boundary(utf8: np.ndarray) -> np.ndarray:
    """Flag the byte boundaries where byte-level pre-tokenization is guaranteed to split.

    It splits before the last character of a whitespace run, and between an ASCII letter and a
    character in ``_PUNCTUATION``.
    """
    data = utf8.tobytes()

    def is_in(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(code in characters for code in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        is_in(string.whitespace.encode())[:-1] & ~is_in(_SPACE_LEAD_BYTES)[1:]
    )
    is_boundary[1:-1] |= (
        is_in(string.ascii_letters.encode())[:-1] & is_in(_PUNCTUATION.encode())[1:]
    )
    return is_boundary
