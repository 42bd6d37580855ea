"""Deduplicate byte substrings across documents using suffix arrays."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.llm.arrays import Ragged, from_binary
from roadflow.llm.minimizers import WindowConfig
from roadflow.llm.repeats import IndexBackend, PartitionConfig, remove_duplicate_spans
from roadflow.llm.suffix_array import compute_lcp_array, sort_suffixes
from roadflow.llm.words import Texts

_SORT_BATCH_BYTES = 2**17


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 50,
    whole_characters: bool = False,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every window of ``width`` bytes that also occurs in a document with a smaller id.

    ``text`` is replaced by a ``dedup`` struct: the text's ``length`` in UTF-8 bytes, the maximal
    ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` bytes. A span may split a
    multi-byte character; ``whole_characters`` removes the rest of that character too, so that
    ``kept`` is valid UTF-8. :mod:`roadflow.llm.repeats` co-locates identical substrings, and each
    task builds suffix arrays over its partition.

    Windows are matched against the original input and never cross document boundaries. Null text is
    treated as empty. Each input row produces one output row. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns pass through, but an
    existing ``dedup`` column is overwritten. Texts are never truncated, and empty input returns no
    rows.
    """
    window_config = WindowConfig(from_binary, np.uint8, width, gram=(width + 1) // 2)
    backend = IndexBackend(partial(repeated_windows, width=width), _SORT_BATCH_BYTES)
    remove_spans = partial(_remove_byte_spans, whole_characters=whole_characters)
    return remove_duplicate_spans(docs, window_config, backend, remove_spans, sizing)


def repeated_windows(passages: Ragged, seniority: np.ndarray, width: int) -> np.ndarray:
    """Flag the start of each window of ``width`` bytes that occurs in an earlier passage.

    ``seniority`` is each passage's document rank, where lower means earlier. Identical windows are
    adjacent in the suffix array, with a common prefix of at least ``width`` bytes.
    """
    suffixes = sort_suffixes(passages.values, width)
    suffixes = suffixes[passages.starts_window(width)[suffixes]]
    group_starts = np.flatnonzero(
        compute_lcp_array(passages.values, suffixes, width) < width
    )
    doc_ranks = Ragged(
        passages.spread(seniority)[suffixes], np.append(group_starts, len(suffixes))
    )
    is_duplicate = np.zeros(len(passages.values), bool)
    is_duplicate[suffixes] = doc_ranks.values > doc_ranks.spread(
        np.minimum.reduceat(doc_ranks.values, group_starts)
    )
    return is_duplicate


def _remove_byte_spans(
    texts: Texts, removed: Ragged, whole_characters: bool
) -> pa.Array:
    data = from_binary(texts)
    keep_mask = ~removed.values
    if whole_characters:
        continuation_indices = np.flatnonzero(data.values[1:] >> 6 == 0b10) + 1
        # Each pass propagates a removal by one byte, and a UTF-8 character has at most four bytes.
        for _ in range(3):
            keep_mask[continuation_indices] &= keep_mask[continuation_indices - 1]
            keep_mask[continuation_indices - 1] &= keep_mask[continuation_indices]
    return data.filter(keep_mask).to_binary()
