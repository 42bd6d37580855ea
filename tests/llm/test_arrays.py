"""Tests for array helpers, string indexes and sketches against naive reference implementations."""

import os
import time
import timeit
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm.arrays import (
    Ragged,
    ranges_to_mask,
    from_binary,
    lengths_to_offsets,
    find_runs,
    window_hashes,
)
from roadflow.llm.evidence import lcs_length, build_position_masks
from roadflow.llm.minhash import JaccardSimilarity, hash_shingles
from roadflow.llm.minimizers import WindowConfig, find_segments
from roadflow.llm.packing import solve_subset_sum
from roadflow.llm.suffix_array import compute_lcp_array, sort_suffixes
from roadflow.llm.suffix_automaton import (
    build_automaton,
    matching_statistics,
    concat_automata,
)
from roadflow.llm.words import LOWER_CASE, hash_words

many_examples = settings(max_examples=200)
small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80).map(bytes)
small_alphabet_lists = st.lists(st.integers(0, 2), max_size=20)
texts = st.lists(
    st.none() | st.text("aAé\0 \n\v\x1c", max_size=30) | st.text("ab", min_size=30)
)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.array(sum(rows, []), np.uint64),
        lengths_to_offsets([len(row) for row in rows]),
    )


def has_same_grouping(left: list, right: list) -> bool:
    """Return whether grouping indices by value gives the same groups for both lists."""
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@many_examples
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 9))))
def test_ranges_to_mask_covers_union_of_overlapping_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [any(start <= i < start + n for start, n in spans) for i in range(30)]
    assert ranges_to_mask(starts, starts + lengths, 30).tolist() == expected


@many_examples
@given(small_alphabet_lists)
def test_find_runs_splits_at_max_length(labels):
    starts, ends = find_runs(np.array(labels), max_length=2)
    full_runs = [list(run) for label, run in groupby(labels) if label]
    expected = [run[i : i + 2] for run in full_runs for i in range(0, len(run), 2)]
    assert [labels[start:end] for start, end in zip(starts, ends)] == expected


@many_examples
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array([None, *texts], pa.string())[1:], LOWER_CASE)
    words = [(text or "").encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    assert has_same_grouping(hashes.values.tolist(), sum(words, []))


@many_examples
@given(small_alphabet_bytes, st.integers(1, 13))
def test_window_hashes_are_equal_iff_windows_are_equal(data, width):
    windows = [data[i : i + width] for i in range(len(data) - width + 1)]
    assert has_same_grouping(
        window_hashes(np.frombuffer(data, np.uint8), width).tolist(), windows
    )


@many_examples
@given(texts, st.integers(1, 5))
def test_hashed_shingle_count_matches_exact_count(texts, width):
    expected = [
        len(JaccardSimilarity(width).shingles((text or "").encode())) for text in texts
    ]
    assert (
        hash_shingles(pa.array(texts, pa.string()), width).lengths.tolist() == expected
    )


def test_equal_windows_share_anchors_and_stay_within_text_boundaries():
    data = np.random.default_rng(1).integers(0, 2, 80_000, np.uint8)
    rows = Ragged(data, np.array([0, 5, 5, 40_000, 80_000]))
    anchors, positions = {}, []
    for start, end, anchor in zip(
        *find_segments(rows, WindowConfig(from_binary, np.uint8, 12, 5))
    ):
        for pos in range(start, end):
            positions.append(pos)
            assert anchors.setdefault(data[pos : pos + 12].tobytes(), anchor) == anchor
    assert positions == [*range(5, 39_989), *range(40_000, 79_989)]


@many_examples
@given(small_alphabet_bytes, st.sampled_from([1, 3, 9, 100]))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    array = np.frombuffer(data, np.uint8)
    suffixes = sort_suffixes(array, depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(array, suffixes, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "pattern", [b"=", b"=" * 5000 + b" ", b"ba"], ids=["one", "many", "pairs"]
)
def test_suffix_sort_time_is_comparable_for_repetitive_and_random_input(pattern):
    def time_sort(data: np.ndarray) -> float:
        return min(
            timeit.repeat(
                lambda: sort_suffixes(data, 50), timer=time.thread_time, number=1
            )
        )

    letters = np.random.default_rng(1).integers(97, 123, 2**17, np.uint8)
    assert time_sort(
        np.resize(np.frombuffer(pattern, np.uint8), len(letters))
    ) < 3 * time_sort(letters)


@many_examples
@given(
    st.lists(small_alphabet_lists, max_size=4), small_alphabet_lists, st.integers(0, 4)
)
def test_matching_statistics_use_only_earlier_passages(passages, symbols, rank):
    def occurs_earlier(substring: list[int]) -> bool:
        return not substring or any(
            bytes(substring) in bytes(passage) for passage in passages[:rank]
        )

    expected = [
        max(
            end - start
            for start in range(end + 1)
            if occurs_earlier(symbols[start:end])
        )
        for end in range(1, len(symbols) + 1)
    ]
    automata = concat_automata(
        [
            build_automaton(make_ragged([symbols]), np.array([-1])),
            build_automaton(make_ragged(passages), np.arange(len(passages))),
        ]
    )
    query_args = np.array([1, 0]), make_ragged([symbols] * 2), np.full(2, rank)
    self_match_lengths = list(range(1, len(symbols) + 1))
    assert (
        matching_statistics(automata, *query_args).tolist()
        == expected + self_match_lengths
    )


@many_examples
@given(small_alphabet_lists, small_alphabet_lists)
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for i, right_symbol in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_symbol == right_symbol
                else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(build_position_masks(left), len(left), right) == row[-1]


@many_examples
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force_optimum(available_counts, capacity):
    counts = solve_subset_sum(available_counts.items(), capacity)
    choices = product(
        *(range(0, length * n + 1, length) for length, n in available_counts.items())
    )
    assert sum(counts.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert all(n <= available_counts[length] for length, n in counts.items())
