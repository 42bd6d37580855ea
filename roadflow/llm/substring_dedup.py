"""Deduplicate word sequences across documents using suffix automata."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.llm.arrays import Ragged, gather_slices, concat_rows
from roadflow.llm.minimizers import WindowConfig
from roadflow.llm.repeats import IndexBackend, PartitionConfig, remove_duplicate_spans
from roadflow.llm.suffix_automaton import build_automaton, matched_windows
from roadflow.llm.waves import match_in_waves
from roadflow.llm.words import VERBATIM, Texts, hash_words, split_words, text_slices

_AUTOMATON_WORDS = 2**16


def remove_repeated_words(
    docs: DataFrame,
    width: int = 50,
    wave_words: int | None = 2**20,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    ``text`` is replaced by a ``dedup`` struct: the text's ``length`` in words, the maximal
    ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` words, joined by single spaces
    and UTF-8 encoded. Words are split on ASCII whitespace and compared by 64-bit hash.

    :mod:`roadflow.llm.repeats` selects the candidate duplicate text. The suffix automata of its
    reference shards are broadcast in batches of ``wave_words`` (see :mod:`roadflow.llm.waves`), at
    about 50 bytes per word, and the text is matched against them. Every batch passes through the
    Spark driver, which is too slow for terabytes of duplicate text. At that scale, set
    ``wave_words`` to None: each automaton is then used in the task that builds it, with the same
    result.

    Windows are matched against the original input and never cross document boundaries. Null text
    has no words. Each input row produces one output row. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Other columns pass through, but an existing ``dedup``
    column is overwritten. Texts are never truncated, and empty input returns no rows.
    """
    window_config = WindowConfig(_word_hashes, np.uint64, width, gram=(width + 2) // 3)
    broadcast_matcher = (
        partial(match_in_waves, width=width, wave_words=wave_words)
        if wave_words
        else None
    )
    backend = IndexBackend(
        partial(_find_duplicate_windows, width=width),
        _AUTOMATON_WORDS,
        broadcast_matcher,
    )
    return remove_duplicate_spans(
        docs, window_config, backend, _remove_word_spans, sizing
    )


def _find_duplicate_windows(
    passages: Ragged, seniority: np.ndarray, width: int
) -> np.ndarray:
    automaton = build_automaton(passages, seniority)
    automaton_ids = np.zeros_like(seniority)
    return matched_windows(automaton, automaton_ids, passages, seniority, width)


def _word_hashes(texts: Texts) -> Ragged:
    return concat_rows(
        hash_words(texts[row_slice], VERBATIM) for row_slice in text_slices(texts)
    )


def _remove_word_spans(texts: Texts, removed: Ragged) -> pa.Array:
    data, starts, ends, offsets = split_words(texts, VERBATIM)
    kept_indices = Ragged(np.arange(len(starts)), offsets).filter(~removed.values)
    has_next_word = kept_indices.starts_window(2)
    words = gather_slices(
        data, starts[kept_indices.values], ends[kept_indices.values] + has_next_word
    )
    return Ragged(words.values, words.offsets[kept_indices.offsets]).to_binary()
