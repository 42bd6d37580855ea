"""Tests that sequence packing preserves every token exactly once with little padding."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import queries
from roadflow.llm.packing import (
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_documents,
)
from roadflow.llm.tokens import TextEncoder
from tests.comparing import assert_rows_equal, rows_of
from tests.llm import samples
from tests.llm.samples import documents, make_edge_case_documents, make_text

EDGE_CASE_FRAGMENTS = [
    "a",
    "Be",
    "é",
    "7",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    ".",
    ",",
    "!",
    "'s",
    "'",
    "<",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(Path(queries.get_tokenizer_path()).read_text("utf-8"))


def get_packed_lengths(
    lengths: list[int], capacity: int, max_slack: int
) -> list[list[int]]:
    pieces = [Piece(i, length, 0, np.zeros(length)) for i, length in enumerate(lengths)]
    sequences = fill_sequences(pieces, capacity, max_slack, pool_size=100)
    return [[len(piece.ids) for piece in sequence] for sequence in sequences]


def get_sequence_lengths(pieces) -> dict[int, int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return lengths


@settings(max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in encoded.rows()] == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  WORDS, and more.", ""]
    encoded = TextEncoder(tokenizer_path.read_text("utf-8")).encode(pa.array(texts))
    expected = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row.tolist() for row in encoded.rows()] == [
        encoding.ids for encoding in expected
    ]


def test_closest_multiset_packs_tighter_than_greedy_longest_first():
    assert get_packed_lengths([5, 4, 4, 3, 2, 2], 10, max_slack=10) == [
        [5, 2, 3],
        [4, 2, 4],
    ]


def test_splits_remainders_only_when_padding_exceeds_max_slack():
    assert get_packed_lengths([6, 6, 6, 6, 6], 10, max_slack=4) == [[6]] * 5
    assert (
        list(map(sum, get_packed_lengths([6, 6, 6, 6, 6], 10, max_slack=0))) == [10] * 3
    )


def test_preserves_all_tokens_of_edge_case_and_long_texts(spark, ids_of):
    rows = [(n, make_text(n * 7 % 90, seed=n)) for n in range(300)]
    rows += [*make_edge_case_documents(), (2000, make_text(30_000, seed=1))]
    docs = documents(spark, rows)
    pieces = pack_documents(
        docs, queries.get_tokenizer_path(), capacity=64, pool_size=70
    ).collect()
    assert max(get_sequence_lengths(pieces).values()) == 64
    actual = [
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ]
    ids_with_eos = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert_rows_equal(
        actual,
        [
            (doc_id, len(ids), *pair)
            for doc_id, ids in ids_with_eos
            for pair in enumerate(ids)
        ],
    )


@pytest.mark.parametrize("n_words, n_padding", [(3, 0), (4, 11)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, ids_of, n_words, n_padding
):
    text = " the" * n_words
    pieces = pack_documents(
        documents(spark, [(1, text)]), queries.get_tokenizer_path(), capacity=16
    )
    (sequence,) = assemble_sequences(pieces, capacity=16, pad_id=9).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == [*ids_of(text), 0] + [9] * n_padding
    )


def test_assembly_drops_duplicate_and_null_pieces(spark):
    token_1 = bytes([1, 0, 0, 0])
    token_2 = bytes([2, 0, 0, 0])
    rows = [
        (7, 1, token_2),
        (7, 0, token_1),
        (7, 0, token_1),
        (7, 2, None),
        (7, None, token_1),
        (None, 0, token_1),
    ]
    pieces = samples.table(
        spark, rows, sequence_id=pa.int64(), offset=pa.int64(), ids=pa.binary()
    )
    assert_rows_equal(
        assemble_sequences(samples.with_conflicting_columns(pieces)),
        [(7, 2, token_1 + token_2)],
    )


def test_empty_input_returns_no_pieces_or_sequences(spark):
    pieces = pack_documents(documents(spark, []), queries.get_tokenizer_path())
    assert pieces.collect() == assemble_sequences(pieces).collect() == []


def test_query_has_correct_checksums_and_low_padding(spark, generated_dir, ids_of):
    docs_table = pq.read_table(
        f"{generated_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    ids = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in rows_of(docs_table)
    }
    pieces = queries.packed_pieces(spark, generated_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = get_sequence_lengths(pieces).values()
    assert sum(lengths) == sum(map(len, ids.values()))
    assert 0.995 * 1024 * len(lengths) < sum(lengths) and max(lengths) == 1024
